"""Readers: stored tables, headed CSV snapshots and the quote endpoint source."""
