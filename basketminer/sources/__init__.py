"""Readers and writers: Parquet tables, basket text files, level and rule text."""
