"""Risk scores and rankings."""
