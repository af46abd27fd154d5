"""Schemas, raw formats and the tables that jobs read and write."""
