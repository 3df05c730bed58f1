"""Readers for the input tables, landed API pages and raw CSV, and the raw CSV writer."""
