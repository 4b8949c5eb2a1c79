"""Readers and writers for input tables, the paginated feed, CSV, and atomically published tables."""
