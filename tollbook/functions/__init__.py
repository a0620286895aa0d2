"""Column expressions for addresses, call paths, amounts, dates and JSON text."""
