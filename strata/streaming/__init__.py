"""Structured Streaming jobs: landing ingest, upsert and mart maintenance."""
