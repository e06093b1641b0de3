"""Structured Streaming ingest and running aggregates."""
