"""Jobs that incrementally merge releases or report batches into tables.

Each merge is committed atomically and recorded under its batch ID, so an interrupted job leaves the
last completed merge readable and resumes from there when rerun.
"""

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when, zeroifnull

from casetide.functions.calendar import year_month
from casetide.keys import LOCATION_KEYS
from casetide.operators.alerts import SPIKE_THRESHOLD, spike_alerts
from casetide.operators.features import with_trend_features
from casetide.operators.lanes import BalancedPartitioner
from casetide.operators.releases import list_release_dates, build_release_panel
from casetide.operators.reports import (
    CURRENT_REPORT_SCHEMA,
    current_reports,
    filter_valid_reports,
)
from casetide.storage.scratch import scratch_scope
from casetide.storage.table import Table

_COUNTRY_DATE_KEYS = ["country", "date"]
_COUNT_HISTORY_SCHEMA = "country string, date date, confirmed bigint, first_release date, changed_release date, revisions int"
_ALERT_HISTORY_SCHEMA = "country string, date string, ma_7 double, z_score double, first_release date, last_release date, status string"


def upsert_reports(
    spark: SparkSession, batches: Mapping[str, DataFrame], folder: str
) -> DataFrame:
    """Upsert the current report per location and day, rewriting only the month partitions a batch touches.

    ``batches`` maps batch IDs to raw reports; batches that were already applied are skipped.
    """
    month = year_month("report_date")
    table = Table(spark, folder, CURRENT_REPORT_SCHEMA, month)

    def deduplicate(reports: DataFrame) -> DataFrame:
        return BalancedPartitioner(reports, LOCATION_KEYS, month).reduced(
            current_reports
        )

    for batch_id, reports in batches.items():
        if not table.has_applied(batch_id):
            table.merge(filter_valid_reports(reports), deduplicate, batch_id)
    return table.read()


def merge_counts(archive: DataFrame, folder: str) -> DataFrame:
    """Upsert the counts of every release, tracking when each first appeared, last changed and how often it changed."""

    def merge_release(
        existing: DataFrame, panel: DataFrame, release: dt.date
    ) -> DataFrame:
        joined = existing.join(
            panel.withColumnRenamed("confirmed", "released"), _COUNTRY_DATE_KEYS, "full"
        )
        is_revised = coalesce(col("confirmed") != col("released"), lit(False))
        return joined.select(
            *_COUNTRY_DATE_KEYS,
            coalesce("released", "confirmed").alias("confirmed"),
            coalesce("first_release", lit(release)).alias("first_release"),
            coalesce(when(~is_revised, col("changed_release")), lit(release)).alias(
                "changed_release"
            ),
            (zeroifnull("revisions") + is_revised.cast("int")).alias("revisions"),
        )

    return _merge_releases(
        archive,
        Table(archive.sparkSession, folder, _COUNT_HISTORY_SCHEMA),
        merge_release,
    )


def sync_alerts(
    archive: DataFrame, folder: str, threshold: float = SPIKE_THRESHOLD
) -> DataFrame:
    """Upsert the alerts of every release, marked ``active`` if the latest release raises them, else ``withdrawn``."""

    def merge_release(
        existing: DataFrame, panel: DataFrame, release: dt.date
    ) -> DataFrame:
        alerts = spike_alerts(with_trend_features(panel), threshold)
        updates = alerts.select(
            *_COUNTRY_DATE_KEYS,
            struct("ma_7", "z_score", lit(release).alias("release")).alias("raised"),
        )
        return existing.join(updates, _COUNTRY_DATE_KEYS, "full").select(
            *_COUNTRY_DATE_KEYS,
            coalesce("raised.ma_7", "ma_7").alias("ma_7"),
            coalesce("raised.z_score", "z_score").alias("z_score"),
            coalesce("first_release", "raised.release").alias("first_release"),
            coalesce("raised.release", "last_release").alias("last_release"),
            when(col("raised").isNull(), "withdrawn")
            .otherwise("active")
            .alias("status"),
        )

    return _merge_releases(
        archive,
        Table(archive.sparkSession, folder, _ALERT_HISTORY_SCHEMA),
        merge_release,
    )


def _merge_releases(
    archive: DataFrame,
    table: Table,
    merge_fn: Callable[[DataFrame, DataFrame, dt.date], DataFrame],
) -> DataFrame:
    """Apply pending releases to ``table``, oldest first. A release may revise any day, so each rewrites the table."""
    applied = {dt.date.fromisoformat(batch_id) for batch_id in table.batches()}
    pending = [
        release for release in list_release_dates(archive) if release not in applied
    ]
    if applied and pending and pending[0] < max(applied):
        raise ValueError(
            f"The release of {pending[0]} is older than that of {max(applied)}, which is already merged"
        )
    for release in pending:
        with scratch_scope(archive.sparkSession):
            table.replace(
                merge_fn(table.read(), build_release_panel(archive, release), release),
                release.isoformat(),
            )
    return table.read()
