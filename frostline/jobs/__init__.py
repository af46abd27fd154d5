"""Restartable batch jobs. Each reads from and writes to a `Store`."""
