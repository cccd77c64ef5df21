"""Column functions and small per-page helpers."""
