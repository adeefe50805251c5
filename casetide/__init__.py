"""Outbreak monitoring on Spark: case panels, trends, risk scores, alerts and forecasts."""

__version__ = "0.1.0"
