"""Structured Streaming jobs over arriving complaint tickets and network rows."""
