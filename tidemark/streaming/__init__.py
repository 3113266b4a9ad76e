"""Structured Streaming jobs. None of them drops late data based on event time."""
