"""Structured Streaming jobs over the trip topic (or a captured copy of it)."""
