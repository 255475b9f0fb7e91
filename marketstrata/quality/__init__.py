"""Data quality checks: structural model tests, and value rules that gate publishing of the summary."""
