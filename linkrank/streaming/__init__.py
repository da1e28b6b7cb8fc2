"""Structured Streaming jobs over arriving page records and link records."""
