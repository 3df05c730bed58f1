"""Structured Streaming jobs.

Messages can arrive arbitrarily late, so no job sets a watermark, which would drop late rows. Except
for counts by arrival month, results are independent of arrival order and batch boundaries.
"""
