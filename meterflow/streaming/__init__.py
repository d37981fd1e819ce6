"""Structured Streaming jobs: continuous ingest, rollups, disconnect counts and alerts."""
