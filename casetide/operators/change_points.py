"""Offline change point detection: find the days on which a series changed level, and flag breakouts."""

import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    arrow_udf,
    col,
    inline_outer,
    lag,
    lit,
    log1p,
    size,
)

from casetide.keys import COUNTRY_KEYS, Keys, date_ordered_window
from casetide.operators.panel import collect_series
from casetide.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Costs within this tolerance are treated as equal.
COST_TOLERANCE = 1e-9

_SERIES_BATCH_SIZE = 256


def segment_by_level(
    features: DataFrame,
    min_days: int = 7,
    penalty: float = 5.0,
    keys: Keys = COUNTRY_KEYS,
) -> DataFrame:
    """Split each series into segments in which its 7-day average has a constant level.

    Levels are means of ``ln(1 + ma_7)``, so a doubling has the same weight in small and large countries.
    Change points come from `find_optimal_segmentations`. A segment is a breakout if its ``log_level`` is above
    that of the previous segment, which was not itself an increase: the first rise after a baseline or a decline.

    Each series is processed as a single array, and only the resulting segments are shuffled afterwards.
    """
    if min_days < 1 or penalty < 0:
        raise ValueError(
            "Segments need at least one day, and the penalty must not be negative"
        )

    def segment_batch(series: pa.Array) -> pa.Array:
        arrays = [values.values.to_numpy() for values in series]
        chunks = (
            arrays[offset : offset + _SERIES_BATCH_SIZE]
            for offset in range(0, len(arrays), _SERIES_BATCH_SIZE)
        )
        bounds = itertools.chain.from_iterable(
            find_optimal_segmentations(chunk, min_days, penalty) for chunk in chunks
        )
        segment_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
        return pa.array(
            [list(itertools.pairwise(series_bounds)) for series_bounds in bounds],
            pa.list_(segment_type),
        )

    def array_mean(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x) / size(values)

    series = collect_series(
        features.select(*keys, "date", "ma_7", log1p("ma_7").alias("level")), keys
    )
    segment_bounds = arrow_udf(segment_batch, "array<struct<start: int, end: int>>")(
        "days.level"
    )
    segment_days = F.slice("days", col("start") + 1, col("end") - col("start"))
    segments = (
        series.select("*", inline_outer(segment_bounds))
        .select(*keys, segment_days.alias("own"))
        .select(
            *keys,
            array_min("own.date").alias("start_date"),
            array_max("own.date").alias("end_date"),
            size("own").alias("days"),
            array_mean(col("own.ma_7")).alias("mean_ma_7"),
            array_mean(col("own.level")).alias("log_level"),
        )
    )
    lag_1, lag_2 = (
        lag("log_level", offset).over(date_ordered_window(keys, "start_date"))
        for offset in (1, 2)
    )
    is_rising = (col("log_level") > lag_1).eqNullSafe(True)
    was_rising = (lag_1 > lag_2).eqNullSafe(True)
    return segments.withColumn("is_breakout", is_rising & ~was_rising)


def find_optimal_segmentations(
    series: Sequence[np.ndarray], min_rows: int, penalty: float
) -> list[list[int]]:
    """Return the minimum-cost segment boundaries of each series, from 0 to its length.

    Segments have at least ``min_rows`` rows. The cost is the sum of squared deviations from the segment means
    plus ``penalty`` per change point. Ties go to the earliest start of the last segment, then of the one
    before it. A series too short to split is returned as a single segment.

    Implements PELT (Killick, Fearnhead and Eckley, 2012), which is exact. For each end position it evaluates
    the candidate starts of the last segment and prunes those dominated by a change point at that position.
    The candidates of all series share the same flat arrays, so each step is a few vectorized operations.
    """
    sizes = np.array([len(values) for values in series])
    sums = np.zeros((sizes.max() + 1, len(series)))
    for index, values in enumerate(series):
        sums[1 : len(values) + 1, index] = np.cumsum(values - values.mean())
    # The sum of squares is the same for every segmentation, so it is omitted from the costs.
    min_cost = np.full(sums.shape, np.inf)
    last_start = np.zeros(sums.shape, int)
    min_cost[0] = -penalty
    series_id = np.arange(len(series))
    start = np.zeros_like(sizes)
    expiry = sizes + 1

    for end in range(min_rows, len(sums)):
        if end >= 2 * min_rows:
            series_id = np.append(series_id, np.arange(len(series)))
            expiry = np.append(expiry, sizes + 1)
            start = np.append(start, np.full_like(sizes, end - min_rows))
        is_active = expiry > end
        series_id = series_id[is_active]
        start = start[is_active]
        expiry = expiry[is_active]

        costs = (
            min_cost[start, series_id]
            + penalty
            - (sums[end, series_id] - sums[start, series_id]) ** 2 / (end - start)
        )
        np.minimum.at(min_cost[end], series_id, costs)
        excess = costs - min_cost[end, series_id]
        last_start[end] = end
        np.minimum.at(
            last_start[end],
            series_id[excess <= COST_TOLERANCE],
            start[excess <= COST_TOLERANCE],
        )
        # Delay pruning: a change point at this position is only valid once a full segment fits after it.
        expiry = np.where(
            excess > penalty + COST_TOLERANCE,
            np.minimum(expiry, end + min_rows),
            expiry,
        )

    def backtrack(index: int) -> list[int]:
        bounds = [int(sizes[index])]
        while bounds[-1]:
            bounds.append(int(last_start[bounds[-1], index]))
        return bounds[::-1]

    return [backtrack(index) for index in range(len(series))]
