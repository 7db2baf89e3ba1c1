"""Structured Streaming versions of the feed load."""
