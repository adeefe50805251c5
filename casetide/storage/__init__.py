"""Storage layer for output and intermediate tables."""
