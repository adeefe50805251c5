"""Early-warning queries."""
