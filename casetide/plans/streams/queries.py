"""Queries that run the streaming jobs against a replay of the stored feeds.

Each feed is delivered to an inbox directory in time slices. The job restarts from its checkpoint after
every delivery, as a scheduled job would.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from casetide.jobs.csv_export import restore_files
from casetide.models.regressors import LINEAR, fit_baseline
from casetide.models.training import TRAIN, filter_split, split_by_position
from casetide.operators.releases import ARCHIVE_FILE_KEYS
from casetide.plans.inputs import materialize_training_table
from casetide.sources.csv_files import stream_release_text
from casetide.sources.feeds import replay, stream_notices, stream_reports
from casetide.sources.tables import read_csv_archive, read_notices, read_reports
from casetide.storage.scratch import new_unique_dir
from casetide.streaming.boards import LatestTotalsJob, RiskLeaderboardJob
from casetide.streaming.job import StreamJob
from casetide.streaming.landing import NoticeCountJob, ReportIngestJob
from casetide.streaming.monitor import ClosedDayMonitor, ClosedDaySink
from casetide.streaming.outputs import (
    BreakoutAlertSink,
    FeatureSink,
    PredictionSink,
    SeasonalAlertSink,
    SpikeAlertSink,
)
from casetide.streaming.releases import ReleaseIngestJob
from casetide.streaming.silence import SilenceMonitor


def stream_report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid reports from the stream into a table, deduplicating them and flagging late arrivals."""
    job = ReportIngestJob(spark, new_unique_dir(spark, "report-ingest"))
    _replay_reports(spark, data_dir, job)
    return job.reports.read().drop("published_at")


def stream_latest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each country's latest cumulative total as reports arrive."""
    job = LatestTotalsJob(spark, new_unique_dir(spark, "latest-totals"))
    _replay_reports(spark, data_dir, job)
    return job.totals.read()


def stream_risk_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a risk leaderboard of all countries, rescored after every micro-batch."""
    job = RiskLeaderboardJob(spark, new_unique_dir(spark, "risk-board"))
    _replay_reports(spark, data_dir, job)
    return job.board.read()


def stream_trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each country's trend features once per day, when that day closes."""
    sink = FeatureSink(spark, new_unique_dir(spark, "live-features"))
    _monitor_reports(spark, data_dir, sink)
    return sink.features.read()


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit spike alerts as days close, using each country's prior history as the baseline."""
    sink = SpikeAlertSink(spark, new_unique_dir(spark, "live-alerts"))
    _monitor_reports(spark, data_dir, sink)
    return sink.alerts.read()


def stream_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each country's level shifts as days close, flagging those that are breakouts."""
    sink = BreakoutAlertSink(spark, new_unique_dir(spark, "live-breakouts"))
    _monitor_reports(spark, data_dir, sink)
    return sink.shifts.read()


def stream_seasonal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for closed days far above the country's day-of-week baseline, computed from prior weeks only."""
    sink = SeasonalAlertSink(spark, new_unique_dir(spark, "live-seasonal-alerts"))
    _monitor_reports(spark, data_dir, sink)
    return sink.alerts.read()


def stream_silence_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open an alarm when a location has not reported for over 96 hours, and close it when reporting resumes."""
    monitor = SilenceMonitor(spark, new_unique_dir(spark, "silence-watch"))
    monitor.finish(_replay_reports(spark, data_dir, monitor))
    return monitor.alarms.read()


def stream_daily_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed notices per country and day, counting late arrivals separately."""
    job = NoticeCountJob(spark, new_unique_dir(spark, "notice-counts"))
    inbox = new_unique_dir(spark, "inbox")
    for _ in replay(read_notices(spark, data_dir), "received_at", inbox):
        job.catch_up(stream_notices(spark, inbox))
    return job.counts.read()


def stream_csv_releases(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Maintain a risk summary for each CSV release as its files are ingested from a directory."""
    archive = read_csv_archive(spark, data_dir)
    inbox = new_unique_dir(spark, "inbox")
    restore_files(archive, inbox)
    num_files = archive.select(*ARCHIVE_FILE_KEYS).distinct().count()
    job = ReleaseIngestJob(spark, new_unique_dir(spark, "release-watch"))
    job.catch_up(
        stream_release_text(spark, inbox, max(1, math.ceil(num_files / num_batches)))
    )
    return job.summaries.read()


def _replay_reports(spark: SparkSession, data_dir: str, job: StreamJob) -> str:
    """Replay the report feed, running the job after each delivery, and return the inbox path."""
    inbox = new_unique_dir(spark, "inbox")
    for _ in replay(read_reports(spark, data_dir), "published_at", inbox):
        job.catch_up(stream_reports(spark, inbox))
    return inbox


def _monitor_reports(spark: SparkSession, data_dir: str, sink: ClosedDaySink) -> None:
    monitor = ClosedDayMonitor(spark, new_unique_dir(spark, "monitor"), [sink])
    monitor.finish(_replay_reports(spark, data_dir, monitor))
