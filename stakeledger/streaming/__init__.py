"""Structured Streaming jobs: incremental ingest and continuously maintained reports."""
