"""Structured Streaming jobs over the download feed."""
