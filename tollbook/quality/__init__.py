"""Data quality checks for feeds and stored tables. Failures are returned as rows, never raised."""
