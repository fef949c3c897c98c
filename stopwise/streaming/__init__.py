"""Structured Streaming jobs: delay-report ingestion and live scoring."""
