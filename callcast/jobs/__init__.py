"""Batch jobs that write to warehouse tables."""
