"""Restartable Structured Streaming jobs that incrementally update their output tables."""
