"""Structured Streaming jobs: lake object counts, extraction ingest and the catalog change feed."""
