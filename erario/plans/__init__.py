"""Composed jobs: the model graph, stored marts, ingest runs and model runs."""
