"""Structured Streaming jobs that incrementally update tables from text, changes or requests."""
