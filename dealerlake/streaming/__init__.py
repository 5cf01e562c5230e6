"""Streaming jobs built on Structured Streaming."""
