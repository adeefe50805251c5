"""Regression models of same-day case counts."""
