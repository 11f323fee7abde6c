"""Structured Streaming jobs and the replay-safe tables their sinks maintain."""
