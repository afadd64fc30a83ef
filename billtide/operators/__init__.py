"""DataFrame operators: ingestion steps, merges, checks and shared aggregation helpers."""
