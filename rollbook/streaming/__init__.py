"""Structured Streaming jobs over page responses as they land."""
