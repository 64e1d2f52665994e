"""Structured Streaming jobs: incremental feed ingest and continuously revised trips."""
