"""Repair decreasing cumulative totals with isotonic regression.

The trend features clamp negative daily counts to zero. That retains cases removed by a downward revision,
so the daily counts sum to more than the cumulative total. Isotonic regression instead makes the smallest
adjustment to the totals that leaves them non-decreasing.
"""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, get, posexplode_outer

from casetide.keys import COUNTRY_KEYS, Keys
from casetide.operators.panel import collect_series
from casetide.session import register_pickle_by_value

register_pickle_by_value(__name__)


def with_repaired_totals(panel: DataFrame, keys: Keys = COUNTRY_KEYS) -> DataFrame:
    """Add ``repaired``, each series' `fit_isotonic_regression` totals, and their delta ``repaired_new_cases``.

    The delta is non-negative, and null on the first row of a series. The UDF receives one array per series,
    so a panel that is already partitioned by series is not shuffled.
    """

    def repair_batch(batch: pa.Array) -> pa.Array:
        fitted = [
            fit_isotonic_regression(totals.values.to_numpy().tolist())
            for totals in batch
        ]
        return pa.array(fitted, pa.list_(pa.float64()))

    series = collect_series(panel, keys).withColumn(
        "totals", arrow_udf(repair_batch, "array<double>")("days.confirmed")
    )
    exploded = series.select(
        *keys, "totals", posexplode_outer("days").alias("row", "day")
    )
    repaired, previous = (get("totals", col("row") - lag) for lag in (0, 1))
    new_cols = {"repaired": repaired, "repaired_new_cases": repaired - previous}
    return (
        exploded.withColumns(new_cols)
        .select(*keys, "day.*", *new_cols)
        .select(*panel.columns, *new_cols)
    )


def repair_panel(panel: DataFrame, keys: Keys = COUNTRY_KEYS) -> DataFrame:
    """Return the panel with repaired totals as ``confirmed``, for computing features, scores and alerts."""
    return with_repaired_totals(panel, keys).select(
        *keys, "date", col("repaired").alias("confirmed")
    )


def fit_isotonic_regression(totals: Iterable[int]) -> list[float]:
    """Return the non-decreasing least-squares fit to ``totals``, in linear time.

    Uses the pool adjacent violators algorithm (Ayer et al., 1955): a block is merged into the previous one
    if its mean is lower. Means are compared by integer cross-multiplication, so rounding errors cannot cause
    a spurious merge or leave a decrease.
    """
    blocks: list[tuple[int, int]] = []
    for total in totals:
        size = 1
        while blocks and blocks[-1][0] * size > total * blocks[-1][1]:
            prev_total, prev_size = blocks.pop()
            total, size = total + prev_total, size + prev_size
        blocks.append((total, size))
    return [total / size for total, size in blocks for _ in range(size)]
