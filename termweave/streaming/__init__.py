"""Structured Streaming jobs: indexing, totals, snapshots, uploads, requests."""
