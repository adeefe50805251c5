"""Build the panel: one row per series and day, with the cumulative count in ``confirmed``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    expr,
    inline_outer,
    lead,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from casetide.keys import COUNTRY_KEYS, Keys, date_ordered_window, cumulative_window
from casetide.session import get_shuffle_partitions

BLOCK_DAYS = 28


def has_country() -> Column:
    """Return whether ``country`` is non-empty. Names are never trimmed or case-folded, so whitespace counts."""
    return col("country").isNotNull() & (col("country") != "")


def sum_wide_rows(
    wide_df: DataFrame, keys: Keys, partition_by: Keys | None = None
) -> DataFrame:
    """Sum wide-format rows by ``keys`` and day into a panel partitioned for per-series windows.

    A wide row stores its counts in the ``cells`` array and their dates in ``blocks``. Each block covers
    `BLOCK_DAYS` days and holds its ``number`` since the Unix epoch and its ``slots``: the 1-based index
    into ``cells`` for each day, or null for days without a column. Empty cells count as 0.

    Rows are aggregated and shuffled per block and only exploded into days afterwards, so each key is
    shuffled once per block instead of once per day. Map-side partial aggregation reduces even the
    largest country to one row per block and task.
    """
    day_sums_sql = ", ".join(
        f"sum(if(slots[{day}] is null, null, coalesce(cells[slots[{day}] - 1], 0)))"
        for day in range(BLOCK_DAYS)
    )
    block_sums = (
        wide_df.select(*keys, "cells", inline_outer("blocks"))
        .filter(col("number").isNotNull())
        .groupBy(*keys, "number")
        .agg(expr(f"array({day_sums_sql})").alias("sums"))
    )
    # An explicit partition count stops AQE from coalescing partitions that are only small before the explode.
    partitioned = block_sums.repartition(
        get_shuffle_partitions(wide_df.sparkSession), *(partition_by or keys)
    )
    daily = partitioned.select(
        *keys, "number", posexplode_outer("sums").alias("day", "confirmed")
    )
    date = date_from_unix_date(col("number") * BLOCK_DAYS + col("day"))
    return daily.filter(col("confirmed").isNotNull()).select(
        *keys, date.alias("date"), "confirmed"
    )


def collect_series(df: DataFrame, keys: Keys = COUNTRY_KEYS) -> DataFrame:
    """Collect each series into one row, with its non-key columns in the date-sorted array ``days``.

    The array size is bounded by the number of calendar days.
    """
    value_columns = [name for name in df.columns if name not in (*keys, "date")]
    return df.groupBy(*keys).agg(
        sort_array(collect_list(struct("date", *value_columns))).alias("days")
    )


def build_cumulative_panel(changes: DataFrame, keys: Keys = COUNTRY_KEYS) -> DataFrame:
    """Build a gap-filled panel from one ``change`` per series and date.

    Each series runs from its first to its last date. ``confirmed`` is the running sum of
    ``change``; on filled-in days, ``change`` and any other count columns are 0.
    """
    count_columns = [name for name in changes.columns if name not in (*keys, "date")]
    days_to_next = datediff(lead("date").over(date_ordered_window(keys)), "date")
    totals = changes.withColumns(
        {
            "confirmed": F.sum("change").over(cumulative_window(keys)),
            "days": coalesce(days_to_next, lit(1)),
        }
    )
    filled = totals.withColumn("offset", explode(sequence(lit(0), col("days") - 1)))
    return filled.select(
        *keys,
        date_add("date", "offset").alias("date"),
        "confirmed",
        *(
            when(col("offset") == 0, col(name)).otherwise(0).alias(name)
            for name in count_columns
        ),
    )


def events_to_panel(
    events: DataFrame,
    date: Column,
    weight: Column | None = None,
    keys: Keys = COUNTRY_KEYS,
) -> DataFrame:
    """Aggregate events of any kind into a panel with ``new_cases`` and their running sum ``confirmed``.

    All series cover the same date range, from the earliest to the latest event overall. Each event
    is counted ``weight`` times; events without a date are dropped.
    """
    weighted = events.select(
        *keys,
        date.alias("date"),
        (lit(1) if weight is None else weight).alias("weight"),
    )
    daily = (
        weighted.filter(col("date").isNotNull())
        .groupBy(*keys, "date")
        .agg(F.sum("weight").alias("change"))
    )
    # Referencing the sums keeps this subquery's plan identical to the main one, so Spark reuses the shuffle.
    date_range = (
        daily.filter(col("change").isNotNull())
        .agg(array(F.min("date"), F.max("date")))
        .scalar()
    )

    # Pad each series without another shuffle: its first row also emits a zero count at both ends of the range.
    partitioned = daily.repartition(get_shuffle_partitions(events.sparkSession), *keys)
    flagged = partitioned.withColumn(
        "first", row_number().over(date_ordered_window(keys)) == 1
    )
    dates = when(col("first"), concat(array("date"), date_range)).otherwise(
        array("date")
    )
    padded = (
        flagged.select(*keys, "change", posexplode(dates).alias("copy", "date"))
        .groupBy(*keys, "date")
        .agg(F.sum(when(col("copy") == 0, col("change")).otherwise(0)).alias("change"))
    )
    return build_cumulative_panel(padded, keys).select(
        *keys, "date", col("change").alias("new_cases"), "confirmed"
    )
