"""Generic DataFrame operators designed to preserve parallelism under key skew."""
