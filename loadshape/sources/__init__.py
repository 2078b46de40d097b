"""Readers and writers: the parquet input tables, delivered text files and text exports."""
