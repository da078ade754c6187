"""Structured Streaming jobs over arriving assignment and request files."""
