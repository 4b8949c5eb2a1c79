"""Structured Streaming queries that incrementally update tables between full refreshes."""
