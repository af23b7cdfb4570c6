"""Structured Streaming jobs over fetched records: load what is new, then stop."""
