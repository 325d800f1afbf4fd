"""Readers: declared schemas, Parquet and CSV scans, landed CSV text files."""
