"""Data quality checks for the primary store."""
