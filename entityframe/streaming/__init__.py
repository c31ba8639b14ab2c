"""Streams of store kinds, their sinks and keyed merges."""
