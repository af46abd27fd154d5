"""Structured Streaming jobs that incrementally update the tables in a `Store`."""
