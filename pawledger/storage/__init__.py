"""Sinks: Parquet folders, catalog tables, incrementally loaded tables, and the shared workspace."""
