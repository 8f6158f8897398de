"""Structured Streaming ingest jobs with restartable progress and idempotent sinks."""
