"""Ingest landed provider responses into the raw tables and track failures."""
