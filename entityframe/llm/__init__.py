"""Operators for preparing training text: deduplication, filtering, scoring, encoding and packing."""
