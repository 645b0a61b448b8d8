"""Structured Streaming jobs: continuous receipt ingest and running set sums."""
