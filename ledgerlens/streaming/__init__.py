"""Structured Streaming: topic ingest, running daily totals and the fraud monitor."""
