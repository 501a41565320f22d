"""Batch jobs. Each reads a source or the store, writes tables and is safe to rerun."""
