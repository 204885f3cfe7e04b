"""Readers and writers: Parquet tables, landed JSON lines and CSV folders."""
