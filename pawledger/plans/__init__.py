"""End-to-end pipelines from raw CSV or landed pages to the six marts."""
