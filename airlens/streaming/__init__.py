"""Structured Streaming jobs: incremental hourly series, city snapshot, headline, alerts, ingestion, refresh."""
