"""Incremental cleaning and reporting with Structured Streaming."""
