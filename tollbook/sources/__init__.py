"""Data sources and sinks: raw feeds, stored tables, CSV files and scratch space."""
