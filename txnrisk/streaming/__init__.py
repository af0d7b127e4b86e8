"""Structured Streaming ingest of the payment message log."""
