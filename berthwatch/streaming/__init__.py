"""Structured Streaming jobs over the report topic: archive, windowed detection, episodes."""
