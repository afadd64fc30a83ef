"""Structured Streaming jobs: running cost totals, rise alerts and export ingestion."""
