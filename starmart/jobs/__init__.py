"""Batch jobs that write files or warehouse tables."""
