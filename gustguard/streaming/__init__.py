"""Structured Streaming versions of the ingest and detection jobs."""
