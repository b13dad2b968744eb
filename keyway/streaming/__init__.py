"""Structured Streaming jobs: file ingest, latest-write merge and windowed line counts."""
