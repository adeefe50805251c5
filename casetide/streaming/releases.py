"""Streaming ingestion of CSV release files from a folder."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, when, zeroifnull

from casetide.jobs.summary import SUMMARY_COUNTS
from casetide.keys import RELEASE_COUNTRY_KEYS
from casetide.operators.releases import summarize_risk_by_release
from casetide.operators.wide_csv import (
    accepted_panel,
    validate_files,
    rejected_lines,
    tally_files,
)
from casetide.session import create_small_dataframe
from casetide.sources.csv_files import with_row_ids
from casetide.storage.scratch import cached
from casetide.storage.table import Table
from casetide.streaming.job import StreamJob

_LINE_COUNT_COLUMNS = ("accepted_lines", "rejected_lines")
_SUMMARY_SCHEMA = (
    "release_date date, accepted_lines bigint, rejected_lines bigint, latest_date date, total_countries bigint, "
    "high_risk_count bigint, medium_risk_count bigint, low_risk_count bigint, total_alerts bigint"
)
_PANEL_SCHEMA = "release_date date, country string, date date, confirmed bigint"
_QUARANTINE_SCHEMA = (
    "file string, line_no bigint, line_text string, release_date date, reason string"
)


class ReleaseIngestJob(StreamJob):
    """Maintains ``panels``, ``quarantine`` and ``summaries`` (one row per release) from `stream_release_text`.

    A release's files may arrive in any order and across many micro-batches. Each file is parsed once, and a
    micro-batch rescores only the releases it affects.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        partition_col = col("release_date")
        self.panels = Table(spark, f"{folder}/panels", _PANEL_SCHEMA, partition_col)
        self.quarantine = Table(
            spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA, partition_col
        )
        self.summaries = Table(
            spark, f"{folder}/summaries", _SUMMARY_SCHEMA, partition_col
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        with cached(validate_files(with_row_ids(batch_df))) as validated_df, cached(
            tally_files(validated_df)
        ) as line_counts:
            releases = self.summaries.partitions_of(validated_df)
            self.quarantine.append(rejected_lines(line_counts), batch_id)
            case_counts = self.panels.read(releases).unionByName(
                accepted_panel(validated_df, RELEASE_COUNTRY_KEYS)
            )
            case_totals = case_counts.groupBy(*RELEASE_COUNTRY_KEYS, "date").agg(
                F.sum("confirmed").alias("confirmed")
            )
            self.panels.replace(case_totals, batch_id, releases)
            self.summaries.replace(
                self._summarize(releases, line_counts), batch_id, releases
            )

    def _summarize(self, releases: list[str], line_counts: DataFrame) -> DataFrame:
        panels = self.panels.read(releases)
        accepted, rejected = (
            when(predicate("reason"), col("lines")) for predicate in (isnull, isnotnull)
        )
        metric_dfs = [
            self.summaries.read(releases).select("release_date", *_LINE_COUNT_COLUMNS),
            line_counts.select(
                "release_date",
                accepted.alias("accepted_lines"),
                rejected.alias("rejected_lines"),
            ),
            panels.select("release_date", "date"),
            summarize_risk_by_release(panels),
        ]
        # Start with one row per release so that a release with header-only files still gets a summary.
        combined_df = create_small_dataframe(
            self.spark,
            [(dt.date.fromisoformat(release),) for release in releases],
            "release_date date",
        )
        for metric_df in metric_dfs:
            combined_df = combined_df.unionByName(metric_df, allowMissingColumns=True)
        sum_exprs = {
            name: zeroifnull(F.sum(name)).alias(name)
            for name in (*_LINE_COUNT_COLUMNS, *SUMMARY_COUNTS)
        }
        return combined_df.groupBy("release_date").agg(
            *map(sum_exprs.get, _LINE_COUNT_COLUMNS),
            F.max("date").alias("latest_date"),
            *map(sum_exprs.get, SUMMARY_COUNTS),
        )
