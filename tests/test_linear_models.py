"""Compare least-squares models and queries with NumPy references fitted on DuckDB-derived rows."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql.functions import col

from casetide.functions.metrics import error_metrics
from casetide.models.linear import fit_linear
from casetide.models.per_country import INPUT_COLUMNS
from casetide.models.regressors import clip_to_non_negative
from casetide.models.training import FEATURES
from casetide.plans.forecasts import queries as forecasts
from casetide.plans.regression import queries as regression
from casetide.session import create_small_dataframe
from tests import awkward
from tests.builders import collect_sorted
from tests.compare import get_expected_pandas


def close_to(wanted):
    return pytest.approx(wanted, rel=1e-6, abs=1e-6)


def fit_least_squares(train: pd.DataFrame, feature_columns, label_column: str):
    """Fit a least-squares model with an intercept and return a function that computes unclipped predictions."""

    def build_design_matrix(pdf: pd.DataFrame) -> np.ndarray:
        return pdf[list(feature_columns)].assign(intercept=1).to_numpy(float)

    weights = np.linalg.lstsq(
        build_design_matrix(train), train[label_column], rcond=1e-12
    )[0]
    return lambda pdf: build_design_matrix(pdf) @ weights


def errors(actual: pd.Series, predictions: np.ndarray) -> tuple[float, float]:
    residuals = actual - predictions.clip(min=0)
    return residuals.abs().mean(), np.sqrt(residuals.pow(2).mean())


def get_train_test_split(
    data_dir: str, split_query: str
) -> tuple[pd.DataFrame, pd.DataFrame]:
    pdf = get_expected_pandas(data_dir, "training_table").merge(
        get_expected_pandas(data_dir, split_query)
    )
    return pdf[pdf["split"] == "train"], pdf[pdf["split"] == "test"]


def test_recovers_known_weights_with_constant_collinear_and_offset_features(spark):
    a, b = np.random.default_rng(0).integers(0, 50, (2, 400)).astype(float)
    pdf = pd.DataFrame(
        {"a": a, "twin": 2 * a, "far": 1e12 + b, "flat": 0.1, "y": 7 + 4 * a - b}
    )
    model = fit_linear(spark.createDataFrame(pdf), ["a", "twin", "far", "flat"], "y")
    assert [term.slope for term in model.terms] == close_to([2, 1, -1, 0])
    assert (
        model.terms[3].mean,
        model.terms[3].deviation,
        model.terms[3].coefficient,
    ) == (0.1, 0, 0)
    assert model.intercept == close_to(np.mean(7 + 4 * a - b))


def test_single_row_produces_constant_model(spark):
    df = create_small_dataframe(spark, [(3.0, 5.0)], "x double, y double")
    assert collect_sorted(fit_linear(df, ["x"], "y").transform(df), "prediction") == [
        (5.0,)
    ]


def test_metrics_match_hand_computed_values_and_mllib(spark):
    df = create_small_dataframe(
        spark, [(0, -1), (2, 3), (4, 2)], "label double, raw double"
    )
    df = df.withColumn("prediction", clip_to_non_negative(col("raw")))
    (metrics,) = collect_sorted(df.agg(*error_metrics(col("label"), col("prediction"))))
    assert metrics == close_to((1, (5 / 3) ** 0.5, 0.375))
    mllib_metrics = tuple(
        RegressionEvaluator(metricName=name).evaluate(df)
        for name in ("mae", "rmse", "r2")
    )
    assert metrics == close_to(mllib_metrics)


def test_r2_for_constant_label_is_1_if_exact_and_0_otherwise(spark):
    df = create_small_dataframe(
        spark,
        [("exact", 0.1, 0.1)] * 3 + [("off", 0.1, 0.2)] * 3,
        "name string, y double, p double",
    )
    metrics_df = df.groupBy("name").agg(*error_metrics(col("y"), col("p")))
    assert collect_sorted(metrics_df, "name", "r2") == [("exact", 1), ("off", 0)]


def test_linear_coefficients(spark, awkward_data):
    train, _ = get_train_test_split(awkward_data, "positional_split")
    inputs = train[list(FEATURES)]
    means, stddevs = inputs.mean(), inputs.std(ddof=0)
    weights = np.linalg.lstsq((inputs - means) / stddevs, train["label"], rcond=None)[0]
    actual_terms = {
        row[0]: row[1:]
        for row in collect_sorted(regression.linear_coefficients(spark, awkward_data))
    }
    assert actual_terms.pop("intercept") == (
        close_to(train["label"].mean()),
        None,
        None,
    )
    expected_terms = zip(weights, means, stddevs, strict=True)
    assert actual_terms == dict(
        zip(FEATURES, map(close_to, expected_terms), strict=True)
    )


def test_pooled_model_errors_by_country(spark, awkward_data):
    train, test = get_train_test_split(awkward_data, "date_split")
    model = fit_least_squares(train, FEATURES, "label")
    expected = {}
    for country, country_pdf in test.groupby("country"):
        label = country_pdf["label"]
        mae, rmse = errors(label, model(country_pdf))
        r2 = (
            1 - rmse**2 / label.var(ddof=0) if label.nunique() > 1 else float(rmse == 0)
        )
        expected[country] = close_to(
            (
                len(country_pdf),
                mae,
                rmse,
                r2,
                (model(country_pdf).clip(min=0) - label).mean(),
            )
        )
    assert {
        row[0]: row[1:]
        for row in collect_sorted(regression.country_model_errors(spark, awkward_data))
    } == expected


def test_per_country_models(spark, awkward_data):
    train, test = (
        pdf[pdf["horizon"] == 7]
        for pdf in get_train_test_split(awkward_data, "forecast_targets")
    )
    results_by_country = {
        row.country: row
        for row in forecasts.country_forecast_models(spark, awkward_data).collect()
    }
    assert results_by_country.keys() == {
        country
        for country, size in train["country"].value_counts().items()
        if size >= 30
    }
    for country, row in results_by_country.items():
        country_train = train[train["country"] == country]
        country_test = test[test["country"] == country]
        model = fit_least_squares(country_train, INPUT_COLUMNS, "target")
        train_rmse = np.sqrt(
            np.mean((country_train["target"] - model(country_train)) ** 2)
        )
        assert (row.train_rows, row.test_rows, row.train_rmse) == close_to(
            (len(country_train), len(country_test), train_rmse)
        )
        if country_test.empty:
            assert (row.test_mae, row.naive_mae) == (None, None)
            continue
        assert row.naive_mae == close_to(
            (country_test["target"] - country_test["ma_7"]).abs().mean()
        )
        if (
            np.linalg.matrix_rank(
                country_train[list(INPUT_COLUMNS)].assign(intercept=1)
            )
            == len(INPUT_COLUMNS) + 1
        ):
            assert row.test_mae == close_to(
                errors(country_test["target"], model(country_test))[0]
            )


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_backtest(spark, request, data):
    data_dir = request.getfixturevalue(data)
    targets = get_expected_pandas(data_dir, "training_table").merge(
        get_expected_pandas(data_dir, "forecast_targets")
    )
    last_date = get_expected_pandas(data_dir, "trend_features")["date"].max()
    expected = {}
    for fold in range(1, 5):
        test_start = last_date - dt.timedelta(days=13 + 28 * fold)
        for horizon in (7, 14):
            horizon_pdf = targets[targets["horizon"] == horizon]
            train = horizon_pdf[horizon_pdf["target_date"] < test_start]
            test = horizon_pdf[
                horizon_pdf["date"].between(
                    test_start, test_start + dt.timedelta(days=27)
                )
            ]
            if len(train) and len(test):
                model_errors = errors(
                    test["target"], fit_least_squares(train, FEATURES, "target")(test)
                )
                naive_mae = (test["target"] - test["ma_7"]).abs().mean()
                expected[fold, horizon, test_start] = close_to(
                    (len(train), len(test), *model_errors, naive_mae)
                )
    assert {
        row[:3]: row[3:]
        for row in collect_sorted(forecasts.forecast_backtest(spark, data_dir))
    } == expected


@pytest.mark.parametrize("days", [11, awkward.NUM_DAYS])
def test_recursive_forecast_and_risk_labels(spark, tmp_path, days):
    data_dir = awkward.write_tables(tmp_path, days=days)
    features = get_expected_pandas(data_dir, "trend_features").sort_values(
        ["country", "date"]
    )
    lagged_averages = features.groupby("country")[["ma_7", "ma_14"]].shift()
    inputs = pd.concat([features[["lag_1", "lag_7"]], lagged_averages], axis=1).dropna()
    weights = np.linalg.lstsq(
        inputs, features.loc[inputs.index, "daily_new_cases"], rcond=None
    )[0]

    def min_max_scale(values: pd.Series, column: str) -> pd.Series:
        observed = features[column].clip(lower=0)
        return (
            (values.clip(lower=0) - observed.min()) / (observed.max() - observed.min())
        ).clip(0, 1)

    expected_predictions, expected_scores = [], []
    for _, country_pdf in (
        get_expected_pandas(data_dir, "wide_to_panel")
        .sort_values("date")
        .groupby("country")
    ):
        daily_counts = country_pdf["confirmed"].diff().clip(lower=0).dropna().tolist()
        for _ in range(14):
            daily_counts.append(
                max(
                    0,
                    weights
                    @ [
                        daily_counts[-1],
                        daily_counts[-7],
                        np.mean(daily_counts[-7:]),
                        np.mean(daily_counts[-14:]),
                    ],
                )
            )
        ma_7 = pd.Series(
            [
                np.mean(daily_counts[max(0, end - 6) : end + 1])
                for end in range(len(daily_counts))
            ]
        )
        growth = 100 * (ma_7 / ma_7.shift(7).replace(0, np.nan) - 1)
        score = 40 * min_max_scale(growth, "growth_rate") + 30 * min_max_scale(
            ma_7, "ma_7"
        )
        expected_predictions += daily_counts[-14:]
        expected_scores += (
            score + 20 * min_max_scale(growth.diff(), "case_acceleration") + 10
        ).tolist()[-14:]

    forecast_pdf = (
        forecasts.recursive_forecast(spark, data_dir)
        .orderBy("country", "horizon")
        .toPandas()
    )
    risk_labels_pdf = (
        forecasts.forecast_risk_labels(spark, data_dir)
        .orderBy("country", "horizon")
        .toPandas()
    )
    np.testing.assert_allclose(
        forecast_pdf["predicted"], expected_predictions, rtol=1e-6, atol=1e-6
    )
    np.testing.assert_allclose(
        risk_labels_pdf["risk_score"], expected_scores, rtol=1e-6
    )
    for country_pdf in (forecast_pdf, risk_labels_pdf):
        assert list(country_pdf["target_date"]) == [
            features["date"].max() + dt.timedelta(days=h)
            for h in country_pdf["horizon"]
        ]
