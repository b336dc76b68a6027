"""Structured Streaming jobs over the booking tables."""
