"""Structured Streaming jobs that update published tables as rentals arrive."""
