"""Structured Streaming jobs: ingest, dedup, windowed counts and scoring."""
