"""Structured Streaming jobs that ingest input files as they arrive."""
