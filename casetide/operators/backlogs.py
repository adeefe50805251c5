"""Redistribute batch-reported cases over the preceding days without reports.

A location that skips weekends, reports weekly or falls behind shows zero-case days followed by one day with the
whole backlog. The zeros look like the end of a wave and the backlog like an outbreak. Small locations also have
real zero-case days, so a gap counts as a reporting pause only if it is statistically significant.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_if,
    datediff,
    lag,
    last,
    struct,
    when,
)

from casetide.keys import (
    COUNTRY_KEYS,
    LOCATION_KEYS,
    Keys,
    preceding_rows_window,
    date_ordered_window,
    series_window,
)

PAUSE_SIGNIFICANCE_LEVEL = 0.001


def with_redistributed_totals(
    panel_df: DataFrame,
    alpha: float = PAUSE_SIGNIFICANCE_LEVEL,
    keys: Keys = COUNTRY_KEYS,
) -> DataFrame:
    """Add ``spread``, the cumulative total linearly interpolated over reporting pauses, and an ``is_paused`` flag.

    The days between two changes in the total are a pause if the Poisson probability of zero cases over them
    is below ``alpha``, at both the daily rate leading up to the first change and the rate leading up to the
    second. First cases, recounts, outbreaks in low-incidence locations and ongoing pauses are left unchanged.

    Totals remain integers and change only on paused days. Every window is partitioned within a series, so
    a panel that is already partitioned by series needs no shuffle.
    """
    if not 0 < alpha < 1:
        raise ValueError("The chance must lie between 0 and 1")
    current = struct("date", "confirmed")
    prev_change = col("before")
    next_change = col("after")
    has_changed = ~col("confirmed").eqNullSafe(
        lag("confirmed").over(date_ordered_window(keys))
    )
    changes_df = (
        panel_df.withColumn("step", when(has_changed, current))
        .withColumn(
            "before", last("step", ignorenulls=True).over(preceding_rows_window(keys))
        )
        .withColumn(
            "rate",
            last(_daily_rate(prev_change, col("step")), ignorenulls=True).over(
                preceding_rows_window(keys)
            ),
        )
        .withColumn("after", F.max("step").over(series_window([*keys, "before.date"])))
    )
    interval_days, elapsed_days = (
        datediff(end["date"], prev_change["date"]) for end in (next_change, current)
    )
    expected_at_prev_rate, expected_at_next_rate = (
        rate * (interval_days - 1)
        for rate in (col("rate"), _daily_rate(prev_change, next_change))
    )
    min_expected_cases = -math.log(alpha)
    is_paused = (
        (expected_at_prev_rate > min_expected_cases)
        & (expected_at_next_rate > min_expected_cases)
        & (elapsed_days < interval_days)
    ).eqNullSafe(True)
    prorated_cases = call_function(
        "div",
        (next_change["confirmed"] - prev_change["confirmed"]).cast("decimal(19)")
        * elapsed_days,
        interval_days,
    )
    interpolated_total = when(
        is_paused, prev_change["confirmed"] + prorated_cases
    ).otherwise(col("confirmed"))
    return changes_df.select(
        *panel_df.columns,
        interpolated_total.alias("spread"),
        is_paused.alias("is_paused")
    )


def redistribute_backlogs(
    panel_df: DataFrame,
    alpha: float = PAUSE_SIGNIFICANCE_LEVEL,
    keys: Keys = COUNTRY_KEYS,
) -> DataFrame:
    """Return the panel with redistributed totals as ``confirmed``, as input for features, scores and alerts."""
    return with_redistributed_totals(panel_df, alpha, keys).select(
        *keys, "date", col("spread").alias("confirmed")
    )


def redistribute_backlogs_by_location(
    location_panel_df: DataFrame, alpha: float = PAUSE_SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Redistribute backlogs per location, then aggregate by country and date with a count of ``paused_locations``.

    A country's total keeps rising while one of its provinces pauses, so aggregating first would hide the pause.
    """
    return (
        with_redistributed_totals(location_panel_df, alpha, LOCATION_KEYS)
        .groupBy("country", "date")
        .agg(
            F.sum("confirmed").alias("confirmed"),
            F.sum("spread").alias("spread"),
            count_if("is_paused").alias("paused_locations"),
        )
    )


def _daily_rate(start: Column, end: Column) -> Column:
    return (end["confirmed"] - start["confirmed"]) / datediff(
        end["date"], start["date"]
    )
