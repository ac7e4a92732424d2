"""Structured Streaming variants of the exports and counts."""
