"""Structured Streaming jobs over the live feeds."""
