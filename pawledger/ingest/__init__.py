"""Ingest landed API pages and CSV files into the raw table and audit the incoming data."""
