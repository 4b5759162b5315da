"""Scans and sinks: record tables, CSV uploads, quarantines, Parquet stores."""
