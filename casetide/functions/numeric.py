"""Numeric expressions that propagate nulls and are safe in ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, max_by, nanvl, rint, shiftright, size, when


def clamp_min(value: Column, lower: float) -> Column:
    """Clamp ``value`` to a lower bound. Unlike ``greatest``, this preserves nulls."""
    return when(value < lower, lit(lower)).otherwise(value)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp ``value`` to the range [``lower``, ``upper``], preserving nulls."""
    return (
        when(value < lower, lit(lower)).when(value > upper, lit(upper)).otherwise(value)
    )


def round_half_even(value: Column, decimals: int) -> Column:
    """Round to ``decimals`` decimal places, with ties to even (banker's rounding)."""
    scale = 10.0**decimals
    return rint(value * scale) / scale


def round_for_comparison(value: Column) -> Column:
    """Round to 6 decimal places so that floating-point error does not affect ties or threshold checks."""
    return round_half_even(value, 6)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return nanvl(value, lit(None).cast("double"))


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither NaN nor infinite. Return null for null input."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def min_max_scale(value: Column, lower: Column, upper: Column) -> Column:
    """Scale ``value`` so that ``lower`` maps to 0 and ``upper`` to 1. Equal bounds give 0; NaN becomes null."""
    span = when(upper == lower, lit(math.inf)).otherwise(upper - lower)
    return nan_to_null((value - lower) / span)


def sorted_median(values: Column) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    lower, upper = (
        get(values, shiftright(size(values) - offset, 1)) for offset in (1, 0)
    )
    return (lower + upper) / 2


def latest_non_null(value: Column, date: Column) -> Column:
    """Aggregate to the latest non-null ``value`` by ``date``."""
    return max_by(value, when(value.isNotNull(), date))
