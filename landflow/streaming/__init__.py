"""Continuous ingestion of flow export files with Structured Streaming."""
