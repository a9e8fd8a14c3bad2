"""Structured Streaming jobs for continuous ingestion of landing files and message feeds."""
