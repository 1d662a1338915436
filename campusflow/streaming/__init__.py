"""Structured Streaming versions of the extract jobs."""
