"""Structured Streaming jobs: continuous file ingestion and continuously
maintained fact, daily totals and quality profiles."""
