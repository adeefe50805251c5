"""Append-only streaming monitor that emits each country's daily features once, when the day closes."""

from collections.abc import Sequence
from contextlib import nullcontext
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    date_sub,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_seconds,
    unix_date,
)

from casetide.keys import LOCATION_KEYS, series_window
from casetide.operators.features import (
    LOOKBACK_ROWS,
    TREND_COLUMNS,
    is_warmed_up,
    with_daily_cases,
    with_trends,
)
from casetide.operators.lanes import BalancedPartitioner
from casetide.operators.panel import build_cumulative_panel
from casetide.operators.report_steps import compute_report_deltas
from casetide.operators.reports import (
    CURRENT_REPORT_COLUMNS,
    CURRENT_REPORT_SCHEMA,
    GRACE_DAYS,
    current_reports,
    delay_days,
    filter_valid_reports,
)
from casetide.sources.feeds import read_delivered_reports, stream_reports
from casetide.storage.files import Folder
from casetide.storage.scratch import cached
from casetide.storage.table import Table
from casetide.streaming.job import StreamJob

_END_OF_FEED = "end of feed"
_SECONDS_PER_DAY = 86_400


class ClosedDaySink(Protocol):
    """A sink for the features of newly closed days. It must tolerate a replay of the latest batch.

    A sink that reads the features more than once should cache the columns it needs.
    """

    def add(self, features_df: DataFrame, batch_id: str) -> None: ...


class ClosedDayMonitor(StreamJob):
    """Compute features for closed days from reports in ``published_at`` order, and write them to ``sinks``.

    Reports published after their day has closed are dropped. The rest are buffered in a table, and the
    state store holds one row per open day until the watermark closes it, so state size is independent of
    batch size. Closed days then update two small tables: the latest count per location, and the last
    `LOOKBACK_ROWS` days per country. None of these grows over time, and data is keyed by country only
    after its locations have been aggregated.

    Days on which a country has no reports are emitted once it reports again. If input files can arrive
    several days out of order, set ``slack_days`` to extend the watermark delay by that many days.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sinks: Sequence[ClosedDaySink],
        slack_days: int = 0,
    ):
        super().__init__(spark, folder)
        self._outputs = sinks
        self._slack_days = slack_days
        location_schema = (
            "country string, province string, report_date date, confirmed bigint"
        )
        self._waiting = Table(
            spark, f"{folder}/waiting", CURRENT_REPORT_SCHEMA, plain=True
        )
        self._locations = Table(spark, f"{folder}/locations", location_schema)
        self._tails = Table(
            spark, f"{folder}/tails", "country string, date date, change bigint"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Return the on-time reports, plus a marker row with only ``report_date`` set for each day that closes."""
        if self._locations.is_at(_END_OF_FEED):
            raise RuntimeError(
                "This monitor has closed all days and cannot take further reports"
            )
        # A valid report is never published before its report date, so one for day D implies day D - 4 has closed.
        day_start = timestamp_seconds(
            unix_date("report_date").cast("bigint") * _SECONDS_PER_DAY
        )
        reports_df = _filter_on_time_reports(stream_df).select(*CURRENT_REPORT_COLUMNS)
        close_markers_df = (
            reports_df.select("report_date", day_start.alias("day_start"))
            .withWatermark("day_start", f"{GRACE_DAYS + 1 + self._slack_days} days")
            .groupBy("day_start")
            .agg(F.max("report_date").alias("report_date"))
            .drop("day_start")
        )
        return reports_df.unionByName(close_markers_df, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        if self._waiting.has_applied(batch_id):
            # A replayed batch must still be consumed so that Spark commits its state.
            batch_df.count()
        else:
            self._waiting.append(batch_df, batch_id)
        pending_df = self._waiting.read()
        report_date = col("report_date")
        closed_dates = [
            date
            for (date,) in pending_df.filter(isnull("country"))
            .select(report_date)
            .collect()
        ]
        if closed_dates:
            self._close(
                pending_df.filter(
                    isnotnull("country") & report_date.isin(closed_dates)
                ),
                batch_id,
            )
            self._waiting.replace(pending_df.filter(report_date > max(closed_dates)))

    def finish(self, input_dir: str) -> None:
        """Process the remaining files in ``input_dir`` and close all open days. Call only after the feed has ended."""
        if (
            self._locations.is_at(_END_OF_FEED)
            or not Folder(self.spark, input_dir).names()
        ):
            return
        self.catch_up(stream_reports(self.spark, input_dir))
        # A day closes for all locations at once, so every day after the last closed date is still open.
        last_closed_date = self._locations.read().agg(F.max("report_date")).first()[0]
        reports_df = read_delivered_reports(self.spark, input_dir)
        if last_closed_date is not None:
            reports_df = reports_df.filter(col("report_date") > last_closed_date)
        with cached(_filter_on_time_reports(reports_df)) as open_reports_df:
            if not open_reports_df.isEmpty():
                self._close(open_reports_df, _END_OF_FEED)

    def _close(self, reports_df: DataFrame, batch_id: str) -> None:
        """Extend all time series with the days in ``reports_df``. Stored counts have a null ``published_at``."""
        if self._locations.is_at(batch_id):
            return
        combined_df = reports_df.unionByName(
            self._locations.read(), allowMissingColumns=True
        )
        partitioner = BalancedPartitioner(combined_df, LOCATION_KEYS)
        with cached(
            compute_report_deltas(partitioner.bounded(current_reports))
        ) as deltas_df:
            if not self._tails.is_at(batch_id):
                self._extend_countries(
                    deltas_df.filter(isnull("report_date")), partitioner.count, batch_id
                )
            self._locations.replace(
                deltas_df.filter(isnotnull("report_date")).drop("days"), batch_id
            )

    def _extend_countries(
        self, deltas_df: DataFrame, num_partitions: int, batch_id: str
    ) -> None:
        """Emit new country features and update the lookback table. Deltas are shuffled as arrays, then exploded."""
        emitted_df = self._tails.read().select(
            "country", array(struct("date", "change")).alias("days")
        )
        union_df = deltas_df.select("country", "days", lit(0).alias("emitted")).union(
            emitted_df.select("*", lit(1))
        )
        # An explicit partition count stops AQE from coalescing partitions that are small only until exploded.
        nested_df = union_df.repartition(num_partitions, "country")
        delta = F.sum("change").alias("change")
        by_day = nested_df.select("country", "emitted", inline("days")).groupBy(
            "country", "date"
        )
        panel_df = with_trends(
            with_daily_cases(
                build_cumulative_panel(
                    by_day.agg(delta, F.max("emitted").alias("emitted"))
                )
            )
        )
        newly_closed_df = panel_df.filter(is_warmed_up() & (col("emitted") == 0))
        features_df = newly_closed_df.select(
            "country", "date", "confirmed", *TREND_COLUMNS
        )
        with cached(features_df) if len(self._outputs) > 1 else nullcontext():
            for sink in self._outputs:
                sink.add(features_df, batch_id)

        # The first lookback row holds the cumulative total, so a running sum reconstructs the counts.
        lookback_start = date_sub(
            F.max(array_max("days.date")).over(series_window()), LOOKBACK_ROWS - 1
        )
        daily_df = nested_df.withColumn("opening", lookback_start).select(
            "country", "opening", inline("days")
        )
        lookback_df = build_cumulative_panel(
            daily_df.groupBy("country", greatest("date", "opening").alias("date")).agg(
                delta
            )
        )
        self._tails.replace(lookback_df.select("country", "date", "change"), batch_id)


def _filter_on_time_reports(reports_df: DataFrame) -> DataFrame:
    return filter_valid_reports(reports_df).filter(delay_days() <= GRACE_DAYS)
