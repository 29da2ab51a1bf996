"""Batch and incremental jobs that orchestrate table reads and writes."""
