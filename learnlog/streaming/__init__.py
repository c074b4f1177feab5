"""Structured Streaming jobs over arriving logs."""
