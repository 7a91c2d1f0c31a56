"""Structured Streaming jobs over late-landing files."""
