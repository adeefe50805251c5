"""Queries that incrementally update tables from new releases and reports, and diff consecutive releases."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from casetide.jobs import merges
from casetide.jobs.feature_store import FeatureStore
from casetide.operators import releases
from casetide.operators.reports import is_published_before
from casetide.sources.feeds import split_by_time
from casetide.sources.tables import read_csv_archive, read_reports
from casetide.storage.scratch import new_unique_dir


def release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts that each CSV release added, removed or restated relative to the previous release."""
    archive = read_csv_archive(spark, data_dir)
    return releases.diff_case_counts(
        releases.build_release_panels(archive), releases.list_release_dates(archive)
    )


def risk_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the past days whose risk label changed with a new release."""
    archive = read_csv_archive(spark, data_dir)
    return releases.diff_risk_labels(
        releases.build_release_panels(archive), releases.list_release_dates(archive)
    )


def release_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the CSV releases in order into a panel that records when each count last changed."""
    return merges.merge_counts(
        read_csv_archive(spark, data_dir), new_unique_dir(spark, "count-history")
    )


def alert_table_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync an alert table with each release, withdrawing alerts that newer data no longer supports."""
    return merges.sync_alerts(
        read_csv_archive(spark, data_dir), new_unique_dir(spark, "alert-history")
    )


def report_upsert(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Upsert the report feed in batches and return the current count per location and day."""
    batches = split_by_time(read_reports(spark, data_dir), "published_at", num_batches)
    return merges.upsert_reports(
        spark, batches, new_unique_dir(spark, "current-reports")
    )


def incremental_features(
    spark: SparkSession,
    data_dir: str,
    initial_cutoff: dt.datetime = dt.datetime(2024, 3, 1),
    num_updates: int = 2,
) -> DataFrame:
    """Build a feature table from reports published before ``initial_cutoff``, then merge the rest incrementally."""
    reports = read_reports(spark, data_dir)
    store = FeatureStore(spark, new_unique_dir(spark, "feature-store"))
    store.merge(reports.filter(is_published_before(initial_cutoff)), "first build")
    for batch_name, batch in split_by_time(
        reports.filter(~is_published_before(initial_cutoff)),
        "published_at",
        num_updates,
    ).items():
        store.merge(batch, batch_name)
    return store.features.read()
