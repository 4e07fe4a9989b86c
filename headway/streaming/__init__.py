"""Incremental and streaming ingestion of stop records."""
