"""Structured Streaming versions of the collection and mart jobs."""
