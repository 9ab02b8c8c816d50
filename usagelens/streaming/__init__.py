"""Structured Streaming versions of the ingest, merge and aggregation jobs."""
