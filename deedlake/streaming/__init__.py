"""Incremental ingest and the continuously maintained seasonal mart (Structured Streaming)."""
