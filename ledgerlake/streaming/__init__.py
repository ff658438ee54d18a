"""Structured Streaming jobs over the statement topic."""
