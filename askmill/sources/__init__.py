"""Readers and writers for tables, snapshot files, datasets and working storage."""
