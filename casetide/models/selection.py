"""Model selection with bootstrap confidence intervals.

Rows within a country are correlated, and a few large outbreaks account for most of the squared error. Error
differences are therefore bootstrapped over countries rather than rows, with the same resamples for every model.
"""

import itertools
import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from casetide.models.regressors import Regressor, with_predictions
from casetide.session import get_shuffle_partitions, create_small_dataframe

_COMPARISON_SCHEMA = (
    "model_a string, model_b string, test_rows bigint, test_countries bigint, rmse_a double, rmse_b double, "
    "difference double, difference_low double, difference_high double, winner string"
)
# CDF of Poisson(1) at k = 0, 1, 2, ..., truncated where it reaches 1 in floating point.
_POISSON_CDF = list(
    itertools.accumulate(math.exp(-1) / math.factorial(k) for k in range(18))
)


def compare_model_pairs(
    models: Mapping[str, Regressor],
    test_df: DataFrame,
    baseline_cols: Sequence[str] = ("ma_7",),
    num_resamples: int = 1000,
    confidence_level: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Compare the RMSE of every pair of ``models`` and ``baseline_cols``, one row per pair in input order.

    A baseline uses its feature column as the prediction. ``difference`` is ``rmse_a - rmse_b``, with a
    confidence interval at ``confidence_level`` derived from `bootstrap_errors`. If the interval contains 0,
    the difference is not significant on the test countries. ``winner`` is the model with the lowest RMSE,
    with ties broken by input order. The result is empty if there are no models or no test rows.
    """
    models_by_col = {
        f"estimate_{index}": model for index, model in enumerate(models.values())
    }
    names = [*models, *baseline_cols]
    prediction_cols = [*models_by_col, *baseline_cols]
    scored_df = with_predictions(test_df, models_by_col)
    totals = (
        bootstrap_errors(scored_df, prediction_cols, num_resamples, seed)
        .orderBy("resample")
        .collect()
        if models
        else []
    )
    if not totals:
        return create_small_dataframe(test_df.sparkSession, [], _COMPARISON_SCHEMA)

    observed_rmse, *bootstrap_rmses = (
        np.sqrt(np.array(row.squared_errors) / row.rows) for row in totals if row.rows
    )
    winner = names[observed_rmse[: len(models)].argmin()]
    comparisons = []
    for a, b in itertools.combinations(range(len(names)), 2):
        differences = [rmse[a] - rmse[b] for rmse in bootstrap_rmses or [observed_rmse]]
        bounds = np.quantile(
            differences,
            [(1 - confidence_level) / 2, (1 + confidence_level) / 2],
            method="inverted_cdf",
        )
        metrics = (
            observed_rmse[a],
            observed_rmse[b],
            observed_rmse[a] - observed_rmse[b],
            *bounds,
        )
        comparisons.append(
            (names[a], names[b], totals[0].rows, totals[0].countries, *metrics, winner)
        )
    return create_small_dataframe(test_df.sparkSession, comparisons, _COMPARISON_SCHEMA)


def bootstrap_errors(
    df: DataFrame, prediction_cols: Sequence[str], num_resamples: int, seed: int
) -> DataFrame:
    """Run a Poisson bootstrap over countries, returning ``rows``, ``countries`` and ``squared_errors`` per ``resample``.

    ``squared_errors`` holds the sum of squared errors against ``label`` for each prediction column.
    Resample 0 is the original data. In the others, each country is weighted by a Poisson(1) draw
    (Chamandy et al., 2012). Draws are derived from a hash of the country name, so all resamples are
    computed in a single pass, without coordination between tasks and regardless of row order.
    """
    sse_exprs = (F.sum(F.pow(col(name) - col("label"), 2)) for name in prediction_cols)
    country_errors_df = df.groupBy("country").agg(
        count("*").alias("rows"), array(*sse_exprs).alias("errors")
    )
    hashed_df = country_errors_df.withColumn("country", xxhash64(lit(seed), "country"))
    # An explicit partition count stops AQE from coalescing partitions that are only small before the explode.
    repartitioned_df = hashed_df.repartition(
        get_shuffle_partitions(df.sparkSession), "country"
    )
    exploded_df = repartitioned_df.withColumn(
        "resample", explode(sequence(lit(0), lit(num_resamples)))
    )
    weight_expr = when(col("resample") == 0, 1).otherwise(
        _poisson_from_hash(xxhash64("country", "resample"))
    )
    weight = col("weight")
    return (
        exploded_df.withColumn("weight", weight_expr)
        .groupBy("resample")
        .agg(
            F.sum(weight * col("rows")).alias("rows"),
            F.sum(weight).alias("countries"),
            array(
                *(
                    F.sum(weight * col("errors")[index])
                    for index in range(len(prediction_cols))
                )
            ).alias("squared_errors"),
        )
    )


def _poisson_from_hash(hash_col: Column) -> Column:
    uniform = shiftrightunsigned(hash_col, 11) / 2.0**53
    branches = (
        when(uniform < cumulative_prob, k)
        for k, cumulative_prob in enumerate(_POISSON_CDF)
    )
    return coalesce(*branches, lit(len(_POISSON_CDF)))
