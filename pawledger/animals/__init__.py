"""Outcome analysis by animal attribute, and record linkage between related notices."""
