"""Structured Streaming versions of the ingestion, profiling and scoring jobs."""
