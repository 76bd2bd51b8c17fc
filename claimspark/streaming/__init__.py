"""Structured Streaming ingestion of landed files into bronze tables."""
