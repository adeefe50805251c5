"""Regression, forecasting and clustering on the trend features."""
