"""Structured Streaming queries over the live transaction feed."""
