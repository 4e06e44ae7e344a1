"""Structured Streaming versions of the history reports and ingestion jobs."""
