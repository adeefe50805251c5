"""Tests for pairwise model comparison and bootstrap confidence intervals."""

import itertools

import numpy as np
import pandas as pd
import pytest
from casetide.models.linear import LinearModel, Term
from casetide.models.selection import compare_model_pairs, bootstrap_errors
from casetide.models.training import FEATURES
from casetide.plans.regression import queries
from tests.builders import day, collect_sorted
from tests.compare import assert_rows_equal


def linear(**slopes: float) -> LinearModel:
    return LinearModel(
        0.0, tuple(Term(name, slope, 0.0, 1.0) for name, slope in slopes.items()), 1
    )


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    """Generate features for 60 countries of varying scale, with label ``2 * lag_1 + lag_7`` plus noise."""
    rng = np.random.default_rng(5)
    scales = np.repeat(rng.lognormal(2, 0.7, 60), 100)
    pdf = pd.DataFrame(
        rng.uniform(0.5, 1.5, (6000, 8)) * scales[:, None], columns=FEATURES
    ).assign(doubling_time=2.0)
    return pdf.assign(
        country=np.repeat([f"C{n}" for n in range(60)], 100),
        date=list(map(day, range(100))) * 60,
        label=2 * pdf["lag_1"] + pdf["lag_7"] + rng.normal(0, 0.2 * scales),
    )


def test_confidence_intervals_match_reference_country_bootstrap(spark, rows):
    models = {
        "off": linear(lag_1=2.9),
        "right": linear(lag_1=2, lag_7=1),
        "twin": linear(lag_1=2, lag_7=1),
    }
    signal = 2 * rows["lag_1"] + rows["lag_7"]
    predictions = pd.DataFrame(
        {
            "off": 2.9 * rows["lag_1"],
            "right": signal,
            "twin": signal,
            "ma_7": rows["ma_7"],
        }
    )
    squared_errors = predictions.sub(rows["label"], axis=0).pow(2)
    weights = np.random.default_rng(0).poisson(1, (50_000, 60))
    bootstrap_rmse = np.sqrt(
        (weights @ squared_errors.groupby(rows["country"]).sum()).div(
            100 * weights.sum(axis=1), axis=0
        )
    )

    actual_df = compare_model_pairs(models, spark.createDataFrame(rows))
    assert [pair[:2] for pair in actual_df.collect()] == list(
        itertools.combinations(predictions, 2)
    )
    for (
        a,
        b,
        n_rows,
        n_countries,
        rmse_a,
        rmse_b,
        difference,
        ci_low,
        ci_high,
        best_model,
    ) in actual_df.collect():
        assert (n_rows, n_countries, difference, best_model) == (
            6000,
            60,
            rmse_a - rmse_b,
            "right",
        )
        assert (rmse_a, rmse_b) == pytest.approx(
            np.sqrt(squared_errors[[a, b]].mean()).tolist()
        )
        if (a, b) == ("right", "twin"):
            assert difference == ci_low == ci_high == 0
        else:
            quantile_levels = [
                np.mean(bootstrap_rmse[a] - bootstrap_rmse[b] <= bound)
                for bound in (ci_low, ci_high)
            ]
            assert quantile_levels == pytest.approx([0.025, 0.975], abs=0.02)
    assert_rows_equal(
        compare_model_pairs(models, spark.createDataFrame(rows[::-1]).repartition(5)),
        actual_df,
    )


def test_single_country_has_poisson_weights_and_zero_width_interval(spark, rows):
    country_df = spark.createDataFrame(rows[:100])
    weights = [
        weight
        for (weight,) in bootstrap_errors(country_df, ["ma_7"], 20_000, 1)
        .select("countries")
        .collect()
    ]
    assert np.bincount(weights)[:4] / len(weights) == pytest.approx(
        np.exp(-1) / np.array([1, 1, 2, 6]), abs=0.01
    )
    (pair,) = compare_model_pairs({"only": linear(lag_1=3)}, country_df).collect()
    assert [pair.difference_low, pair.difference_high] == pytest.approx(
        [pair.difference] * 2
    )
