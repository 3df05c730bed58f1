"""Column expressions using only built-in Spark functions. Malformed input yields null instead of an error."""
