"""Queries that train, compare and explain the regression models of same-day case counts."""

from pyspark.sql import DataFrame, SparkSession

from casetide.jobs import monitoring
from casetide.jobs.selection import publish_best_model
from casetide.models import regressors, training
from casetide.models.linear import build_coefficient_table
from casetide.models.moments import compute_correlations, standardize
from casetide.models.regressors import BOOSTED, Regressor
from casetide.models.training import (
    FEATURES,
    TRAIN,
    filter_split,
    get_train_test,
    split_by_date,
    split_by_position,
    with_cutoff_date,
)
from casetide.operators.releases import list_release_dates
from casetide.plans.inputs import load_sheet_features, materialize_training_table
from casetide.sources.tables import read_csv_archive
from casetide.storage.scratch import new_unique_dir, scratch_scope


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight features and the label, keeping only rows without missing values."""
    return training.training_table(load_sheet_features(spark, data_dir))


def positional_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the training rows in country and date order, and hold out the last 20%."""
    return training.with_position(
        training_table(spark, data_dir).select("country", "date")
    )


def date_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training rows by date, holding out the latest 20% of dates."""
    return split_by_date(training_table(spark, data_dir)).select(
        "country", "date", "split", "cutoff_date"
    )


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the features using statistics from the training split only, as the linear model does."""
    split_df = split_by_position(materialize_training_table(spark, data_dir))
    return standardize(split_df, filter_split(split_df, TRAIN), FEATURES).select(
        "country", "date", "split", *FEATURES
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlations of the features and the label."""
    return compute_correlations(training_table(spark, data_dir), [*FEATURES, "label"])


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three naive baselines on the test split, for comparison with the trained models."""
    _, test = get_train_test(
        split_by_position(materialize_training_table(spark, data_dir))
    )
    return regressors.evaluate_naive_baselines(test)


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's scaling parameters and coefficients."""
    train, _ = get_train_test(
        split_by_position(materialize_training_table(spark, data_dir))
    )
    return build_coefficient_table(spark, regressors.fit_baseline(train))


def country_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the pooled linear model per country on the latest, held-out dates."""
    train, test = get_train_test(_materialize_date_split(spark, data_dir))
    return regressors.evaluate_by_country(regressors.fit_baseline(train), test)


def _materialize_date_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_by_date(with_cutoff_date(materialize_training_table(spark, data_dir)))
