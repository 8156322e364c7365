"""Structured Streaming jobs with file sources."""
