"""Structured Streaming versions of the three pipeline stages and the crawler monitors."""
