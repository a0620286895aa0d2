"""Contract call graph construction and graph algorithms."""
