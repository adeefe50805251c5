"""Evaluate the direct forecast on held-out dates."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from casetide.jobs.forecasting import publish_forecasts
from casetide.models.forecast import (
    HORIZONS,
    fit_forecasters,
    build_forecast_origins,
    build_labelled_targets,
)
from casetide.models.intervals import with_prediction_interval
from casetide.models.training import TRAIN, filter_split
from casetide.operators.features import with_trend_features
from casetide.plans.forecasts.queries import forecast_evaluation, forecast_intervals
from casetide.plans.inputs import load_sheet_features
from casetide.session import create_small_dataframe
from casetide.storage.table import Table
from tests.builders import make_panel, totals, collect_sorted
from tests.compare import assert_rows_equal, get_expected_pandas


@pytest.fixture(scope="module")
def published(spark, medium_data, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("forecast"))
    return output_dir, publish_forecasts(
        load_sheet_features(spark, medium_data), output_dir
    )


def test_forecast_origins_are_test_rows_and_latest_row_per_country(
    published, medium_data
):
    forecast_pdf = published[1].toPandas()
    split = get_expected_pandas(medium_data, "date_split")
    split["is_latest"] = split["date"] == split.groupby("country")["date"].transform(
        "max"
    )
    origins = split[split["is_latest"] | (split["split"] == "test")]
    expected = [
        (*origin, horizon)
        for origin in origins[["country", "date", "is_latest"]].values
        for horizon in HORIZONS
    ]
    assert sorted(
        forecast_pdf[["country", "origin_date", "is_latest", "horizon"]].itertuples(
            False, None
        )
    ) == sorted(expected)
    assert (origins["split"] == "train").any()

    actuals = get_expected_pandas(medium_data, "trend_features").rename(
        columns={"date": "target_date"}
    )
    np.testing.assert_array_equal(
        forecast_pdf["actual"],
        forecast_pdf.merge(actuals, how="left")["daily_new_cases"],
    )
    assert (
        np.isfinite(forecast_pdf["predicted"]).all()
        and (forecast_pdf["predicted"] >= 0).all()
    )


def test_published_forecast_matches_evaluation_metrics_and_beats_both_baselines(
    spark, published, medium_data
):
    forecast_pdf = published[1].toPandas().rename(columns={"origin_date": "date"})
    targets = get_expected_pandas(medium_data, "forecast_targets").merge(
        get_expected_pandas(medium_data, "training_table")
    )
    evaluation = forecast_evaluation(spark, medium_data).collect()
    assert sorted(row.horizon for row in evaluation) == list(HORIZONS)
    for row in evaluation:
        horizon_pdf = targets[targets["horizon"] == row.horizon]
        train = horizon_pdf[horizon_pdf["split"] == "train"]
        test = horizon_pdf[horizon_pdf["split"] == "test"].merge(forecast_pdf)
        residuals = test["target"] - test["predicted"]
        expected = (
            len(train),
            len(test),
            residuals.abs().mean(),
            np.sqrt(residuals.pow(2).mean()),
            1 - residuals.pow(2).mean() / test["target"].var(ddof=0),
            (test["target"] - test["ma_7"]).abs().mean(),
            (test["target"] - train["target"].mean()).abs().mean(),
        )
        assert row[1:] == pytest.approx(expected)
        assert row.mae < 0.95 * row.naive_mae < row.baseline_mae


def test_interval_coverage_holds_for_countries_outside_calibration_set(published):
    test_df = published[1].where(~col("is_latest") & col("actual").isNotNull())
    is_calibration = pmod(F.hash("country"), lit(2)) == 0
    intervals_pdf = with_prediction_interval(
        test_df.where(~is_calibration), test_df.where(is_calibration)
    ).toPandas()
    assert intervals_pdf.notna().all(axis=None)
    assert (
        0.85
        < intervals_pdf["actual"]
        .between(intervals_pdf["lower"], intervals_pdf["upper"])
        .mean()
        < 0.97
    )


def test_sparse_magnitude_bucket_falls_back_to_nearest_bucket_then_whole_horizon(spark):
    # Errors are relative to the forecast plus one: 50% at 9, 10% at 99, and 20% in the two rows of horizon 8.
    calibration_rows = [
        (7, 9.0, 4.0),
        (7, 9.0, 14.0),
        (7, 99.0, 89.0),
        (7, 99.0, 109.0),
    ] * 10
    calibration_rows += [(7, 9999.0, 0.0), (8, 9.0, 7.0), (8, 99.0, 119.0)]
    forecasts = create_small_dataframe(
        spark,
        [(7, 9.0), (7, 9999.0), (8, 9999.0), (9, 9.0)],
        "horizon int, predicted double",
    )
    intervals_df = with_prediction_interval(
        forecasts,
        create_small_dataframe(
            spark, calibration_rows, "horizon int, predicted double, actual double"
        ),
    )
    assert collect_sorted(intervals_df) == [
        (7, 9, 4, 14),
        (7, 9999, 8999, 10999),
        (8, 9999, 7999, 11999),
        (9, 9, None, None),
    ]


def test_each_latest_forecast_has_prediction_interval(spark, published, medium_data):
    intervals = forecast_intervals(spark, medium_data).toArrow()
    assert_rows_equal(
        intervals.drop(["lower", "upper"]),
        Table(spark, f"{published[0]}/forecast").read(),
        1e-6,
    )
    intervals_pdf = intervals.to_pandas()
    assert (
        intervals_pdf.notna().all(axis=None)
        and intervals_pdf["lower"].between(0, intervals_pdf["upper"]).all()
    )


def test_held_out_counts_do_not_leak_into_training(spark):
    daily_counts = np.random.default_rng(1).integers(20, 90, 108).tolist()

    def fit_slopes(held_out_counts):
        features = with_trend_features(
            make_panel(spark, {"A": totals(daily_counts[:-20] + held_out_counts)})
        )
        model = fit_forecasters(
            filter_split(
                build_labelled_targets(build_forecast_origins(features, [7])), TRAIN
            )
        )[7]
        return [term.slope for term in model.terms]

    assert fit_slopes(daily_counts[-20:]) == pytest.approx(fit_slopes([10**6] * 20))
