"""Structured Streaming versions of the session ingest and activity jobs."""
