"""Structured Streaming jobs over arriving fetches."""
