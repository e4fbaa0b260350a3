"""Structured Streaming jobs and their keyed current-state sink."""
