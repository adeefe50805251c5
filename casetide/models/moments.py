"""Means and covariances from one aggregation: the sufficient statistics for scaling, correlation and least squares."""

import itertools
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from casetide.keys import Keys
from casetide.session import create_small_dataframe

# Sums of squares lose precision once a column's mean exceeds this many standard deviations.
_SAFE_OFFSET = 30


@dataclass(frozen=True)
class Moments:
    """Row count, means and population covariance of a set of columns. Values are exact for constant columns."""

    rows: int
    means: np.ndarray
    covariance: np.ndarray
    varies: np.ndarray

    @property
    def deviations(self) -> np.ndarray:
        """The population standard deviation of each column."""
        return np.sqrt(np.diag(self.covariance).clip(min=0))


def compute_moments_by_group(
    df: DataFrame, columns: Sequence[str], keys: Keys = (), weight: Column | None = None
) -> dict[tuple, Moments]:
    """Compute the moments of ``columns`` grouped by ``keys``, such as the forecast horizon.

    One small matrix per group is collected to the driver, so ``keys`` must have low cardinality; group size
    does not matter. If a column barely varies around a large mean, a second pass centres on that mean for
    numerical stability.
    """
    moments_by_key = _aggregate_moments(
        df, columns, keys, weight, np.zeros(len(columns))
    )
    for moments in moments_by_key.values():
        if np.any(
            moments.varies & (np.abs(moments.means) > _SAFE_OFFSET * moments.deviations)
        ):
            return _aggregate_moments(df, columns, keys, weight, moments.means)
    return moments_by_key


def standardize(
    df: DataFrame, reference_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Centre and scale ``columns`` by their mean and population standard deviation in ``reference_df``.

    Columns that are constant in ``reference_df`` are only centred. If it is empty, no rows are returned.
    """
    moments = compute_moments_by_group(reference_df, columns).get(())
    if moments is None:
        return df.limit(0).withColumns(
            {name: col(name).cast("double") for name in columns}
        )
    column_stats = zip(
        columns, moments.means.tolist(), moments.deviations.tolist(), strict=True
    )
    return df.withColumns(
        {
            name: (col(name) - mean) / (stddev or 1.0)
            for name, mean, stddev in column_stats
        }
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each pair of ``columns``, or null if either column is constant."""
    moments = compute_moments_by_group(df, columns).get(())

    def compute_pearson(a: int, b: int) -> float | None:
        stddev_product = moments.deviations[a] * moments.deviations[b] if moments else 0
        return (
            float(np.clip(moments.covariance[a, b] / stddev_product, -1, 1))
            if stddev_product
            else None
        )

    pairs = [
        (columns[a], columns[b], moments.rows if moments else 0, compute_pearson(a, b))
        for a, b in itertools.combinations(range(len(columns)), 2)
    ]
    schema = "column_a string, column_b string, row_count bigint, correlation double"
    return create_small_dataframe(df.sparkSession, pairs, schema)


def _aggregate_moments(
    df: DataFrame,
    columns: Sequence[str],
    keys: Keys,
    weight: Column | None,
    shifts: np.ndarray,
) -> dict[tuple, Moments]:
    def build_array(aggregates: Iterable[str], name: str) -> Column:
        return F.expr(f"array({', '.join(aggregates)})").alias(name)

    value_exprs = [f"double(`{name}`)" for name in columns]
    exprs_with_shifts = zip(value_exprs, shifts.tolist(), strict=True)
    shifted_exprs = [
        f"({expr} - {shift!r}D)" if shift else expr for expr, shift in exprs_with_shifts
    ]
    pairs = itertools.combinations_with_replacement(shifted_exprs, 2)
    aggregated_df = (
        df.withColumn("row_weight", lit(1.0) if weight is None else weight)
        .groupBy(*keys)
        .agg(
            count("*").alias("rows"),
            F.sum("row_weight").alias("weight"),
            build_array((f"min({expr})" for expr in value_exprs), "lows"),
            build_array((f"max({expr})" for expr in value_exprs), "highs"),
            build_array(
                (f"sum(row_weight * {expr})" for expr in shifted_exprs), "sums"
            ),
            build_array((f"sum(row_weight * {a} * {b})" for a, b in pairs), "products"),
        )
    )
    return {
        tuple(group[: len(keys)]): _moments_from_sums(group, shifts)
        for group in aggregated_df.collect()
        if group.rows
    }


def _moments_from_sums(group: Row, shifts: np.ndarray) -> Moments:
    minimums = np.array(group.lows)
    varies = minimums < np.array(group.highs)
    shifted_means = np.array(group.sums) / group.weight
    cross_products = np.zeros((len(shifts), len(shifts)))
    cross_products[np.triu_indices(len(shifts))] = (
        np.array(group.products) / group.weight
    )
    covariance = (
        cross_products
        + np.triu(cross_products, 1).T
        - np.outer(shifted_means, shifted_means)
    )
    return Moments(
        group.rows,
        np.where(varies, shifts + shifted_means, minimums),
        covariance * np.outer(varies, varies),
        varies,
    )
