"""Structured Streaming jobs over the live scan feed."""
