"""Structured Streaming jobs that incrementally update tables as ratings and exams arrive."""
