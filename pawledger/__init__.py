"""Spark jobs that collect, clean and analyse public notices about stray animals in shelters."""

__version__ = "0.1.0"
