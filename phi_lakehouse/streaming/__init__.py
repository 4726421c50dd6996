"""Structured Streaming versions of the incremental lakehouse jobs."""
