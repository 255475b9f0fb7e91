"""Data audits: revision history, completeness and row count reconciliation."""
