"""Structured Streaming ingestion of arriving batch files into the store's tables."""
