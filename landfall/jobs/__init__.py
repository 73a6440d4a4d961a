"""Batch jobs that publish data: snapshots, loads, restores and cleanups."""
