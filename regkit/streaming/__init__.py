"""Structured Streaming jobs over arriving delivery lines."""
