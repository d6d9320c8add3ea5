"""Structured Streaming jobs: continuous ingest, capture, export and live counts."""
