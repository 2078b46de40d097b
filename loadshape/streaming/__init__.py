"""Structured Streaming jobs over the hourly feed, each replay-safe after a restart."""
