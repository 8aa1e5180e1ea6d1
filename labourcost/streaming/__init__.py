"""Structured Streaming jobs over arriving clock records."""
