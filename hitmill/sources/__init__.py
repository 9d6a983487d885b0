"""Readers for log files and Parquet tables, and a parser from raw lines to typed fields."""
