"""Readers and writers: Parquet tables, raw and wide CSV files, and relational databases."""
