"""Restartable Structured Streaming versions of the mention jobs."""
