"""Snapshot ingestion: reading, validating, landing and loading source files."""
