"""Preparation of training text: deduplication, filtering, scoring, extraction and search."""
