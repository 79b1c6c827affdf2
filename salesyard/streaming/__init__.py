"""Structured Streaming jobs over the order feed and their replay-safe sinks."""
