"""Structured Streaming jobs over record streams and topic archives."""
