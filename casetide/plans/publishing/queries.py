"""Queries that publish the risk summary and the dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, zeroifnull

from casetide.jobs.daily import run_daily
from casetide.jobs.dashboard import Dashboard
from casetide.jobs.summary import (
    SUMMARY_FILE,
    read_summary,
    flatten_summary,
    write_summary,
)
from casetide.models.regressors import BOOSTED
from casetide.models.training import get_train_test, split_by_position
from casetide.operators.alerts import SPIKE_THRESHOLD, with_z_scores
from casetide.operators.digest import build_country_digests, build_snapshot_from_digests
from casetide.operators.releases import list_release_dates, build_release_panel
from casetide.operators.snapshot import build_risk_summary
from casetide.plans.inputs import (
    export_latest_release,
    load_sheet_features,
    load_sheet_scores,
    materialize_training_table,
)
from casetide.sources.tables import read_csv_archive
from casetide.storage.scratch import new_unique_dir, scratch_scope

DASHBOARD_COUNTRY = "Korvenia"


def risk_summary_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the JSON summary for the web page and read it back as one row per top-ten entry."""
    alert_count = count_if(col("z_score") > SPIKE_THRESHOLD).alias("alerts")
    digests = build_country_digests(
        with_z_scores(load_sheet_features(spark, data_dir)), alert_count
    )
    total_alerts = digests.agg(zeroifnull(F.sum("alerts"))).first()[0]
    path = f"{new_unique_dir(spark, 'summary')}/{SUMMARY_FILE}"
    write_summary(
        build_risk_summary(build_snapshot_from_digests(digests), total_alerts), path
    )
    return flatten_summary(read_summary(spark, path))


def dashboard_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each release's dashboard data for all countries to the same paths, in order, and read it back."""
    archive = read_csv_archive(spark, data_dir)
    output_dir = output or new_unique_dir(spark, "dashboard")
    # Publish empty tables if the archive has no releases.
    for release_date in list_release_dates(archive) or [None]:
        with scratch_scope(spark):
            Dashboard(spark, output_dir).publish_release(
                build_release_panel(archive, release_date), release_date
            )
    return Dashboard(spark, output_dir).history()
