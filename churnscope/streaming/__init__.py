"""Structured Streaming jobs: continuous feed ingestion and a live monthly trend."""
