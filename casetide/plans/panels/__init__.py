"""Conversion of each input format to a panel of cumulative cases."""
