"""Readers and writers: databases, CSV landing zones, file stores and Parquet tables."""
