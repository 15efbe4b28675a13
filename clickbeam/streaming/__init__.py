"""Structured Streaming jobs: continuous ingestion, sessions, rollups and live views."""
