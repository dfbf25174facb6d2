"""Structured Streaming jobs over topic messages: landing, validation and monitors."""
