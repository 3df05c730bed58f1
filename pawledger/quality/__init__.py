"""Data quality checks on the raw table: invalid values, conflicting keys and missing notices."""
