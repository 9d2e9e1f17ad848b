"""Readers and writers for CSV exports, workbooks, broker messages and Parquet tables."""
