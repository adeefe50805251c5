"""Incrementally maintained views of the report feed that accept arbitrarily late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from casetide.functions.calendar import year_month
from casetide.jobs.feature_store import FeatureStore
from casetide.keys import COUNTRY_KEYS, LOCATION_KEYS
from casetide.operators.digest import (
    DIGEST_SCHEMA,
    digest,
    merge_digests,
    build_snapshot_from_digests,
)
from casetide.operators.reports import filter_valid_reports
from casetide.operators.sharding import SkewAwareLookup
from casetide.operators.snapshot import rank_by_risk
from casetide.storage.buckets import DEFAULT_BUCKETS, country_bucket
from casetide.storage.keyed import KeyedTable
from casetide.storage.scratch import materialize
from casetide.storage.table import Table
from casetide.streaming.job import StreamJob

_LOCATION_SCHEMA = "country string, province string, report_date date, confirmed bigint"
_TOTALS_SCHEMA = "country string, confirmed bigint, locations bigint, latest_date date, oldest_date date"
_LEADERBOARD_SCHEMA = (
    "country string, rank bigint, confirmed bigint, daily_new_cases double, ma_7 double, growth_rate double, "
    "risk_score double, risk_label string, score_date date"
)


class LatestTotalsJob(StreamJob):
    """Maintain the ``totals`` table: the latest count of each location, summed by country.

    The state store holds one report per location, so it does not grow over time and large countries
    are spread across all partitions. Each micro-batch emits only the locations it has reports for. Only
    their countries are re-aggregated and upserted, reading just the location buckets that contain them.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, num_buckets: int = DEFAULT_BUCKETS
    ):
        super().__init__(spark, folder)
        bucket = country_bucket(spark, folder, num_buckets)
        self.totals = KeyedTable(
            spark, f"{folder}/totals", _TOTALS_SCHEMA, COUNTRY_KEYS
        )
        self._locations = KeyedTable(
            spark, f"{folder}/locations", _LOCATION_SCHEMA, LOCATION_KEYS, bucket
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        latest_report = F.max(
            struct("report_date", "published_at", "report_id", "confirmed")
        )
        locations_df = (
            filter_valid_reports(stream_df)
            .groupBy(*LOCATION_KEYS)
            .agg(latest_report.alias("newest"))
        )
        return locations_df.select(
            *LOCATION_KEYS, "newest.report_date", "newest.confirmed"
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        updates_df = materialize(batch_df, "changed-locations")
        self._locations.upsert(updates_df, batch_id)
        country_lookup = SkewAwareLookup(
            updates_df.select("country").distinct(), "country"
        )
        buckets = self._locations.changes.partitions_of(country_lookup.table)
        locations_df = self._locations.read(
            buckets, lambda df: country_lookup.join_to(df, "province", "left_semi")
        )
        totals_df = locations_df.groupBy("country").agg(
            F.sum("confirmed").alias("confirmed"),
            count("*").alias("locations"),
            F.max("report_date").alias("latest_date"),
            F.min("report_date").alias("oldest_date"),
        )
        self.totals.upsert(totals_df, batch_id)


class RiskLeaderboardJob(StreamJob):
    """Maintain the ``board`` table: all countries ranked by current risk score.

    Any report can change the normalization of all scores. To rescore without scanning the full history,
    features are pre-aggregated into one `digest` per country and month, recomputed only when a batch
    changes that month, and then merged into one digest per country. Each batch therefore reads the monthly
    digests in the affected buckets, plus one row for every other country. The board is replaced atomically.
    """

    def __init__(
        self, spark: SparkSession, folder: str, num_buckets: int = DEFAULT_BUCKETS
    ):
        super().__init__(spark, folder)
        self.board = Table(spark, f"{folder}/board", _LEADERBOARD_SCHEMA)
        self._store = FeatureStore(spark, folder, num_buckets)
        self._months = KeyedTable(
            spark,
            f"{folder}/digests",
            DIGEST_SCHEMA,
            ["country", "period"],
            self._store.bucket,
        )
        self._countries = KeyedTable(
            spark, f"{folder}/countries", DIGEST_SCHEMA, COUNTRY_KEYS
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        def update_leaderboard(changed_months_df: DataFrame) -> None:
            updates_df = materialize(
                digest(changed_months_df, year_month("date")), "changed-months"
            )
            self._months.upsert(updates_df, batch_id)
            countries_df = updates_df.select("country").hint("merge")
            buckets = self._months.changes.partitions_of(updates_df)
            monthly_digests_df = self._months.read(
                buckets, lambda df: df.join(countries_df, "country", "left_semi")
            )
            self._countries.upsert(merge_digests(monthly_digests_df), batch_id)
            self.board.replace(
                rank_by_risk(build_snapshot_from_digests(self._countries.read())),
                batch_id,
            )

        self._store.merge(batch_df, batch_id, on_change=update_leaderboard)
