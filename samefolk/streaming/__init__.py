"""Structured Streaming jobs that ingest from a landing folder and maintain persisted tables."""
