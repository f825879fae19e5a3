"""Batch jobs that write snapshots, datasets and tables."""
