"""Structured Streaming jobs that ingest sensor files from an input directory."""
