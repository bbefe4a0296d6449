"""Structured Streaming jobs that incrementally update stored tables and can be safely stopped at any time."""
