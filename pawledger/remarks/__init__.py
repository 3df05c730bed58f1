"""Text analysis of free-text remarks and their relationship to animal outcomes."""
