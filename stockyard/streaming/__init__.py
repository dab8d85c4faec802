"""Structured Streaming jobs over the command log and the access log."""
