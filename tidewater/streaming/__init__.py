"""Structured Streaming versions of ingest, merge and monitoring."""
