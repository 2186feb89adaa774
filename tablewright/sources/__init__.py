"""Readers and writers: Parquet tables, CSV folders, typed tables, file audits."""
