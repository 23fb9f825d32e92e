"""Structured Streaming jobs that incrementally update stores and live tables."""
