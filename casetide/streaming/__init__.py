"""Structured Streaming jobs on the live feeds."""
