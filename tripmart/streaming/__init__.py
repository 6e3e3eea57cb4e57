"""Structured Streaming jobs: file ingest into the lake and live ride counts."""
