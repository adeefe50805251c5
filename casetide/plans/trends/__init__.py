"""Trends and hotspots."""
