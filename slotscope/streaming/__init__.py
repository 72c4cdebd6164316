"""Structured Streaming jobs: continuous job ingestion, hourly cost windows,
failure alerts and run-log alerts."""
