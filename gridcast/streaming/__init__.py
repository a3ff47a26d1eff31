"""Continuous and incremental ingest of landed files."""
