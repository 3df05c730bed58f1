"""Change feed processing: incremental table updates and analysis of animal wait times."""
