"""Shelter analyses: caseload, overcrowding, adjusted comparisons and catchment areas."""
