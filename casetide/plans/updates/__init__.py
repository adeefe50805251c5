"""Incremental table updates from new releases and reports."""
