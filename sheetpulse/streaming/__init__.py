"""Structured Streaming jobs over landed sheet responses."""
