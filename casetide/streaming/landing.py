"""Ingestion jobs for feeds in which duplicates can arrive arbitrarily late.

A watermark would limit how late a duplicate can be detected, and state would grow unbounded without one.
Batches are instead deduplicated against the rows already ingested. A duplicate is identical to its original
and so maps to the same partition, which means each batch is checked only against the partitions it affects.
Tables are partitioned by day unless another ``period_fn`` is given; for a sparse feed, use ``year_month``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from casetide.operators.notices import deduplicate_cases
from casetide.operators.reports import (
    GRACE_DAYS,
    delay_days,
    deduplicate_reports,
    get_invalid_reports,
    filter_valid_reports,
)
from casetide.sources.tables import REPORT_SCHEMA
from casetide.storage.scratch import cached
from casetide.storage.table import Table
from casetide.streaming.job import StreamJob

PeriodFn = Callable[[str], Column]


class ReportIngestJob(StreamJob):
    """Deduplicate reports, appending valid ones to ``reports`` with a late flag and invalid ones to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str, period_fn: PeriodFn = to_date):
        super().__init__(spark, folder)
        partition = period_fn("published_at")
        self.reports = Table(
            spark,
            f"{folder}/reports",
            f"{REPORT_SCHEMA}, delay_days int, late boolean",
            partition,
        )
        self.quarantine = Table(
            spark, f"{folder}/quarantine", f"{REPORT_SCHEMA}, reason string", partition
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        lateness_columns = {
            "delay_days": delay_days(),
            "late": delay_days() > GRACE_DAYS,
        }
        with cached(batch_df):
            affected_partitions = self.reports.partitions_of(batch_df)
            for table, reports_df in (
                (
                    self.reports,
                    deduplicate_reports(filter_valid_reports(batch_df)).withColumns(
                        lateness_columns
                    ),
                ),
                (self.quarantine, get_invalid_reports(batch_df).drop("deliveries")),
            ):
                table.append(
                    reports_df.join(
                        table.read(affected_partitions), "report_id", "left_anti"
                    ),
                    batch_id,
                )


class NoticeCountJob(StreamJob):
    """Maintain ``counts`` of cases per country and day, split into on-time and late (received after the day closed)."""

    def __init__(self, spark: SparkSession, folder: str, period_fn: PeriodFn = to_date):
        super().__init__(spark, folder)
        schema = "country string, date date, on_time_cases bigint, late_cases bigint"
        self.counts = Table(spark, f"{folder}/counts", schema, period_fn("date"))
        self._counted = Table(
            spark, f"{folder}/counted", "notice_id bigint, date date", period_fn("date")
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        cases_df = deduplicate_cases(batch_df)
        counted_df = self._counted.read(self._counted.partitions_of(cases_df))
        with cached(cases_df.join(counted_df, "notice_id", "left_anti")) as new_df:
            late = col("late").cast("bigint")
            deltas_df = new_df.select(
                "country",
                "date",
                (1 - late).alias("on_time_cases"),
                late.alias("late_cases"),
            )
            self.counts.merge(deltas_df, _sum_daily_counts, batch_id)
            self._counted.append(new_df.select("notice_id", "date"), batch_id)


def _sum_daily_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("country", "date").agg(
        *(F.sum(name).alias(name) for name in ("on_time_cases", "late_cases"))
    )
