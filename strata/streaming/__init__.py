"""Structured Streaming jobs: bronze ingest of arriving files, a retracting vote summary, monthly counts."""
