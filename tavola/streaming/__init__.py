"""Structured Streaming jobs over the till feed and the CSV export folder."""
