"""Data quality checks and fixes for source files, records, and stored and published tables."""
