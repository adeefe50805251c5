"""Growth metrics for case time series."""

import math
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import lit, log, try_divide, when

from casetide.functions.numeric import clamp_min

ZeroBase = Literal["null", "inf"]

# Lower bound on the growth rate in percent, which caps the doubling time.
MIN_DOUBLING_GROWTH = 0.1


def percent_growth(
    current: Column, base: Column, zero_base: ZeroBase = "null"
) -> Column:
    """Return the percent change from ``base`` to ``current``.

    A positive value over a zero base returns null, or infinity with ``zero_base="inf"``. Zero over
    zero is null in both modes.
    """
    growth = 100 * (try_divide(current, base) - 1)
    if zero_base == "null":
        return growth
    if zero_base == "inf":
        return when((base == 0) & (current > 0), lit(math.inf)).otherwise(growth)
    raise ValueError(f"zero_base must be 'null' or 'inf', not {zero_base!r}")


def doubling_time(growth: Column) -> Column:
    """Return the doubling time in periods at ``growth`` percent per period (weeks, for weekly growth)."""
    return math.log(2) / log(1 + clamp_min(growth, MIN_DOUBLING_GROWTH) / 100)
