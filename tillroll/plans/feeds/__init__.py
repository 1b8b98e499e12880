"""Ingestion and auditing of the raw feeds."""
