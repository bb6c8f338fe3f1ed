"""Structured Streaming over the captured calls."""
