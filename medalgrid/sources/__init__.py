"""Readers and writers: Parquet tables, JSON lines, CSV, HTML files, keyed stores."""
