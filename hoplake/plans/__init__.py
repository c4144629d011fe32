"""Batch jobs that read tables, apply operators and write to the lake."""
