"""An incrementally updated feature table that applies report batches without recomputing its full history."""

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    struct,
    trunc,
)

from casetide.functions.calendar import year_month
from casetide.keys import (
    COUNTRY_KEYS,
    PARTITION_KEY,
    LOCATION_KEYS,
    date_ordered_window,
    series_window,
)
from casetide.operators.features import (
    FEATURE_SCHEMA,
    LOOKBACK_ROWS,
    with_trend_features,
)
from casetide.operators.lanes import BalancedPartitioner
from casetide.operators.panel import build_cumulative_panel
from casetide.operators.reports import (
    CURRENT_REPORT_SCHEMA,
    aggregate_country_changes,
    current_reports,
    filter_valid_reports,
    with_change,
)
from casetide.operators.sharding import SkewAwareLookup
from casetide.storage.buckets import DEFAULT_BUCKETS, MAX_BUCKETS, country_bucket
from casetide.storage.keyed import KeyedTable
from casetide.storage.scratch import cached, scratch_scope
from casetide.storage.table import Table

# Sentinel partition month for each location's latest report. It sorts after every real month.
_NOT_SUPERSEDED = 999_999


class FeatureStore:
    """Maintains the ``features`` and ``reports`` tables in one folder.

    A batch invalidates a country's features from its earliest report date in the batch, or from the day
    after the country's last stored report if that is earlier. Only the affected countries' reports around
    those dates are re-aggregated, and only the resulting rows are written; a batch rewrites no existing file.

    Recomputing needs each location's last known count before those dates, however old it is. Reports are
    therefore partitioned by the month in which a later report superseded them, with the latest reports kept
    separately: the partitions from a given month onward contain every report in effect since then.
    A report that moves to another partition leaves a stale copy, which is harmless like any duplicate report.

    Both tables are partitioned by month and by country bucket. A batch reads only the buckets it touches,
    each from its own earliest month, so one old revision does not trigger a full history scan. Its reports
    are shuffled once, by a `BalancedPartitioner` over those buckets, and its features are written from the
    partitions that compute them.
    """

    def __init__(
        self, spark: SparkSession, folder: str, num_buckets: int = DEFAULT_BUCKETS
    ):
        self.bucket = country_bucket(spark, folder, num_buckets)
        feature_partition = year_month("date") * MAX_BUCKETS + self.bucket
        report_partition = (
            coalesce(year_month("next_date"), lit(_NOT_SUPERSEDED)) * MAX_BUCKETS
            + self.bucket
        )
        self.features = KeyedTable(
            spark,
            f"{folder}/features",
            FEATURE_SCHEMA,
            ["country", "date"],
            feature_partition,
            distinct_batches=True,
        )
        self._reports = Table(
            spark,
            f"{folder}/reports",
            f"{CURRENT_REPORT_SCHEMA}, next_date date",
            report_partition,
        )

    def merge(
        self,
        reports: DataFrame,
        batch_id: str,
        on_change: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Apply a batch of raw reports, skipping it if ``batch_id`` has already been applied.

        Before the batch is committed, ``on_change`` is called with all features of each country and
        month that has recomputed rows.
        """
        if self._reports.has_applied(batch_id):
            return
        with scratch_scope(reports.sparkSession), cached(
            filter_valid_reports(reports)
        ) as valid_reports:
            start_dates = SkewAwareLookup(self._days_to_redo(valid_reports), "country")
            if not start_dates.n_rows:
                return
            bucket_starts = dict(
                start_dates.table.groupBy(self.bucket).agg(F.min("redo_from")).collect()
            )
            stored_reports = self._reports_in_force(start_dates, bucket_starts)
            partitioner = BalancedPartitioner(
                stored_reports.drop("next_date").unionByName(valid_reports),
                LOCATION_KEYS,
                self.bucket,
            )
            deduplicated = partitioner.reduced(current_reports)
            next_date = lead("report_date").over(
                date_ordered_window([*LOCATION_KEYS, PARTITION_KEY], "report_date")
            )
            with cached(
                with_change(deduplicated.withColumn("next_date", next_date))
            ) as effective_reports:
                self.features.upsert(
                    _recompute_features(effective_reports, start_dates, partitioner),
                    batch_id,
                )
                if on_change is not None:
                    on_change(self._redone_months(start_dates, bucket_starts))
                # Write the reports last: until they are committed, a retry derives the same dates to recompute.
                self._reports.append(
                    _get_reports_to_write(
                        effective_reports, stored_reports, start_dates, partitioner
                    ),
                    batch_id,
                    condense=_deduplicate_current_reports,
                )

    def _days_to_redo(self, valid_reports: DataFrame) -> DataFrame:
        first_reported = SkewAwareLookup(
            valid_reports.groupBy("country").agg(
                F.min("report_date").alias("first_reported")
            ),
            "country",
        )
        latest_partitions = self._reports.partitions_of(
            first_reported.table.withColumn("next_date", lit(None).cast("date"))
        )
        latest_reports = first_reported.join_to(
            self._reports.read(latest_partitions), "province", "left_semi"
        )
        combined = first_reported.table.unionByName(
            latest_reports.select("country", "report_date"), allowMissingColumns=True
        )
        start_date = least(F.min("first_reported"), date_add(F.max("report_date"), 1))
        return combined.groupBy("country").agg(start_date.alias("redo_from"))

    def _reports_in_force(
        self, start_dates: SkewAwareLookup, bucket_starts: Mapping[int, dt.date]
    ) -> DataFrame:
        """Return the stored reports in effect on any day that the recomputed features need, including the lookback."""
        lookback_starts = {
            bucket: day - dt.timedelta(days=LOOKBACK_ROWS)
            for bucket, day in bucket_starts.items()
        }
        reports = start_dates.join_to(
            self._reports.read(
                _list_partitions_from_month(self._reports, lookback_starts)
            ),
            "province",
        )
        is_effective = isnull("next_date") | (
            col("next_date") > date_sub("redo_from", LOOKBACK_ROWS)
        )
        return reports.filter(is_effective).drop("redo_from")

    def _redone_months(
        self, start_dates: SkewAwareLookup, bucket_starts: Mapping[int, dt.date]
    ) -> DataFrame:
        """Return the batch's features, which need no version resolution, plus the earlier days of the same months."""
        partitions = _list_partitions_from_month(self.features.changes, bucket_starts)
        date = col("date")
        changes = self.features.changes.read(partitions)
        latest_change = lit(changes.agg(F.max("change_number")).first()[0])
        latest_start = lit(start_dates.table.agg(F.max("redo_from")).first()[0])
        batch_features = start_dates.join_to(
            changes.filter(col("change_number") == latest_change)
        ).filter(date >= col("redo_from"))

        def filter_earlier_days(df: DataFrame) -> DataFrame:
            joined = start_dates.join_to(df.filter(date < latest_start))
            return joined.filter(
                (date >= trunc("redo_from", "month")) & (date < col("redo_from"))
            ).drop("redo_from")

        return batch_features.drop("redo_from", "change_number").unionByName(
            self.features.read(partitions, filter_earlier_days)
        )


def _recompute_features(
    effective_reports: DataFrame,
    start_dates: SkewAwareLookup,
    partitioner: BalancedPartitioner,
) -> DataFrame:
    series_keys = ["country", "redo_from", PARTITION_KEY]
    panel = build_cumulative_panel(
        partitioner.deal(
            start_dates.join_to(aggregate_country_changes(effective_reports)),
            COUNTRY_KEYS,
        ),
        series_keys,
    )
    feature_input = panel.filter(
        col("date") >= date_sub("redo_from", LOOKBACK_ROWS)
    ).select(*series_keys, "date", "confirmed")
    return (
        with_trend_features(feature_input, series_keys)
        .filter(col("date") >= col("redo_from"))
        .drop("redo_from")
    )


def _get_reports_to_write(
    effective_reports: DataFrame,
    stored_reports: DataFrame,
    start_dates: SkewAwareLookup,
    partitioner: BalancedPartitioner,
) -> DataFrame:
    """Return the reports that are new, or that this batch supersedes at an earlier date than before.

    Reports dated after the last stored one are always new, so they are not reshuffled.
    """
    reports = effective_reports.select(*stored_reports.columns, PARTITION_KEY)
    last_stored_date = stored_reports.agg(F.max("report_date")).first()[0]
    if last_stored_date is None:
        return reports
    join_key = struct("report_id", "next_date").alias("filing")
    is_later = col("report_date") > last_stored_date
    is_affected = isnull("next_date") | (col("next_date") >= col("redo_from"))
    candidates = (
        start_dates.join_to(reports.filter(~is_later), "province")
        .filter(is_affected)
        .select(*stored_reports.columns, join_key)
    )
    new_or_changed = candidates.join(
        stored_reports.select(join_key), "filing", "left_anti"
    ).drop("filing")
    return reports.filter(is_later).unionByName(
        partitioner.deal(new_or_changed, LOCATION_KEYS)
    )


def _deduplicate_current_reports(reports: DataFrame) -> DataFrame:
    """Among the reports not marked as superseded, keep only the latest for each location."""
    with_latest_date = reports.withColumn(
        "newest", F.max("report_date").over(series_window(LOCATION_KEYS))
    )
    return with_latest_date.filter(
        isnotnull("next_date") | (col("report_date") == col("newest"))
    ).drop("newest")


def _list_partitions_from_month(
    table: Table, bucket_starts: Mapping[int, dt.date]
) -> list[str]:
    """List the partitions of each bucket in ``bucket_starts``, from the month of its start date onward."""
    first_months = {
        bucket: day.year * 100 + day.month for bucket, day in bucket_starts.items()
    }
    partition_values = {
        name: divmod(int(name), MAX_BUCKETS) for name in table.partitions()
    }
    return [
        name
        for name, (month, bucket) in partition_values.items()
        if bucket in bucket_starts and month >= first_months[bucket]
    ]
