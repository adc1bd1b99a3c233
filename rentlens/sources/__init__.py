"""Readers and writers: Parquet tables, snapshot CSV files, rule tables and scratch space."""
