"""Regional and seasonal intake analyses: jurisdictions, provinces, seasons and holidays."""
