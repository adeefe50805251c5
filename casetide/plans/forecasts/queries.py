"""Queries that build, evaluate and backtest forecasts from the wide sheet."""

from pyspark.sql import DataFrame, SparkSession

from casetide.jobs.forecasting import publish_forecasts, publish_reconciled_forecasts
from casetide.keys import LOCATION_KEYS
from casetide.models import forecast, hierarchy, recursive
from casetide.models.intervals import with_prediction_interval
from casetide.models.per_country import ERROR_COLUMNS, fit_country_models
from casetide.models.training import TRAIN, filter_split, get_train_test
from casetide.operators.sheet import parse_date_columns, sheet_to_panel
from casetide.plans.inputs import load_sheet_features, load_sheet_panel
from casetide.sources.tables import read_sheet
from casetide.storage.scratch import new_unique_dir
from casetide.storage.table import Table


def forecast_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each complete feature row with the counts 7 to 14 days later, with a leakage-free train/test split."""
    targets = forecast.build_labelled_targets(
        forecast.build_forecast_origins(load_sheet_features(spark, data_dir))
    )
    return targets.select(
        "country", "date", "horizon", "target_date", "target", "split"
    )


def case_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's daily cases 7 to 14 days ahead using saved models, including the test period."""
    return publish_forecasts(
        load_sheet_features(spark, data_dir), new_unique_dir(spark, "forecast")
    )


def forecast_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forecast error at each horizon with two naive baselines."""
    origins = forecast.materialize_forecast_origins(
        load_sheet_features(spark, data_dir)
    )
    targets = forecast.build_labelled_targets(origins)
    return forecast.evaluate_by_horizon(
        targets, forecast.fit_forecasters(filter_split(targets, TRAIN))
    )


def forecast_intervals(
    spark: SparkSession, data_dir: str, coverage: float = 0.9
) -> DataFrame:
    """Return each country's latest forecasts with prediction intervals (90% by default) calibrated on test errors."""
    origins = forecast.materialize_forecast_origins(
        load_sheet_features(spark, data_dir)
    )
    train, test = get_train_test(forecast.build_labelled_targets(origins))
    models = forecast.fit_forecasters(train)
    test_forecasts = forecast.with_forecast(test, models).withColumnRenamed(
        "target", "actual"
    )
    latest_forecasts = (
        forecast.forecasts(origins, models)
        .filter("is_latest")
        .drop("is_latest", "actual")
    )
    return with_prediction_interval(latest_forecasts, test_forecasts, coverage)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a linear forecast on four consecutive periods, refitting before each one."""
    return forecast.backtest(load_sheet_features(spark, data_dir))


def country_forecast_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store a 7-day-ahead model per country, and return its errors alongside a naive baseline's."""
    targets = forecast.build_labelled_targets(
        forecast.build_forecast_origins(
            load_sheet_features(spark, data_dir), horizons=[7]
        )
    )
    model_table = Table(spark, new_unique_dir(spark, "country-models"))
    model_table.replace(fit_country_models(targets))
    return model_table.read().select(*ERROR_COLUMNS)


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 14 days per country by recursively applying a one-day-ahead autoregressive model."""
    panel = load_sheet_panel(spark, data_dir)
    return recursive.forecast_recursively(panel, recursive.fit_next_day_model(panel))


def reconciled_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast 7 to 14 days ahead, reconciled so that provinces sum to countries and countries to the world total.

    Overwrites the table at ``output``, if given.
    """
    return publish_reconciled_forecasts(
        read_sheet(spark, data_dir), output or new_unique_dir(spark, "reconciled")
    )


def reconciliation_backtest(
    spark: SparkSession, data_dir: str, folds: int = 4
) -> DataFrame:
    """Compare errors before and after reconciliation, per level and horizon, over the last ``folds`` 14-day periods."""
    sheet = read_sheet(spark, data_dir)
    step_days = max(forecast.HORIZONS)
    origin_dates = sorted(parse_date_columns(sheet).values(), reverse=True)[
        step_days::step_days
    ][:folds]
    base_forecasts = hierarchy.build_historical_forecasts(
        sheet_to_panel(sheet, LOCATION_KEYS), sheet_to_panel(sheet), origin_dates
    )
    return hierarchy.evaluate_reconciliation(hierarchy.reconcile(base_forecasts))


def forecast_risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk scores and labels for each country's next 14 days from its forecast counts."""
    panel = load_sheet_panel(spark, data_dir)
    return recursive.forecast_risk(panel, recursive.fit_next_day_model(panel))
