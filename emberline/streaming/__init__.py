"""Structured Streaming jobs over raw incident rows arriving file by file."""
