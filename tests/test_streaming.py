"""Tests for streaming jobs: state between batches, out-of-order arrival and mid-batch failure recovery."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from casetide.jobs.csv_export import restore_files
from casetide.sources.csv_files import stream_release_text
from casetide.sources.feeds import replay, stream_notices, stream_reports, split_by_time
from casetide.sources.tables import read_csv_archive, read_notices, read_reports
from casetide.streaming.boards import LatestTotalsJob, RiskLeaderboardJob
from casetide.streaming.landing import NoticeCountJob, ReportIngestJob
from casetide.streaming.monitor import ClosedDayMonitor
from casetide.streaming.outputs import FeatureSink, SpikeAlertSink
from casetide.streaming.releases import ReleaseIngestJob
from tests.builders import day, moment, make_reports, collect_sorted
from tests.compare import assert_rows_equal, expected

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run_with_restarts(job_factory, stream_df) -> int:
    """Run new job instances on the same directory until one succeeds, and return the number of restarts."""
    for restarts in range(10):
        try:
            job_factory().catch_up(stream_df)
            return restarts
        except StreamingQueryException as error:
            assert "stopped before publishing" in str(error)
    raise AssertionError("The job never finished")


def deliver_out_of_order(feed_df, time_col, input_dir):
    """Write the later time slice, then the full feed including those rows again, yielding after each write."""
    for batch_df in (list(split_by_time(feed_df, time_col, 2).values())[1], feed_df):
        batch_df.write.parquet(input_dir, mode="append")
        yield


@pytest.mark.parametrize(
    ("kind", "stop_at", "table", "query"),
    [
        (ReportIngestJob, "quarantine", "reports", "stream_report_ingest"),
        (LatestTotalsJob, "totals", "totals", "stream_latest_totals"),
        (RiskLeaderboardJob, "board", "board", "stream_risk_board"),
    ],
)
def test_output_is_unaffected_by_arrival_order_duplicates_and_restart(
    spark, awkward_data, tmp_path, stop_before_publishing, kind, stop_at, table, query
):
    input_dir = str(tmp_path / "inbox")
    job_dir = str(tmp_path / "job")
    stop_before_publishing(stop_at, passes=1)
    batches = deliver_out_of_order(
        read_reports(spark, awkward_data), "published_at", input_dir
    )
    assert [
        run_with_restarts(
            lambda: kind(spark, job_dir), stream_reports(spark, input_dir)
        )
        for _ in batches
    ] == [0, 1]
    job = kind(spark, job_dir)
    expected_table = expected(awkward_data, query)
    assert_rows_equal(
        getattr(job, table).read().select(expected_table.column_names), expected_table
    )
    if kind is ReportIngestJob:
        expected_quarantine = expected(awkward_data, "report_validation").select(
            ["report_id", "reason"]
        )
        assert_rows_equal(
            job.quarantine.read().select("report_id", "reason"), expected_quarantine
        )


def test_date_partitioned_ingest_drops_late_duplicates(spark, tmp_path):
    job = ReportIngestJob(spark, str(tmp_path))
    reports = [("A", None, offset, 1, moment(offset)) for offset in (0, 30)]
    job.apply(make_reports(spark, reports[:1]), "0")
    job.apply(make_reports(spark, reports), "1")
    assert job.reports.partitions() == [str(day(0)), str(day(30))]
    assert collect_sorted(job.reports.read(), "report_id") == [(0,), (1,)]


def test_notices_are_counted_once_despite_duplicates_and_restart(
    spark, awkward_data, tmp_path, stop_before_publishing
):
    input_dir = str(tmp_path / "inbox")
    job_dir = str(tmp_path / "job")
    stop_before_publishing("counted", passes=1)
    batches = deliver_out_of_order(
        read_notices(spark, awkward_data), "received_at", input_dir
    )
    restarts = [
        run_with_restarts(
            lambda: NoticeCountJob(spark, job_dir), stream_notices(spark, input_dir)
        )
        for _ in batches
    ]
    assert restarts == [0, 1]
    assert_rows_equal(
        NoticeCountJob(spark, job_dir).counts.read(),
        expected(awkward_data, "stream_daily_notices"),
    )


def test_monitor_writes_exactly_once_despite_failure_at_each_table(
    spark, awkward_data, tmp_path, stop_before_publishing
):
    input_dir = str(tmp_path / "inbox")
    job_dir = str(tmp_path / "job")

    def create_monitor():
        return ClosedDayMonitor(
            spark,
            job_dir,
            [FeatureSink(spark, job_dir), SpikeAlertSink(spark, job_dir)],
        )

    for table in ("alerts", "baselines", "tails", "locations"):
        stop_before_publishing(table, passes=1)
    batches = replay(
        read_reports(spark, awkward_data), "published_at", input_dir, deliveries=2
    )
    assert [
        run_with_restarts(create_monitor, stream_reports(spark, input_dir))
        for _ in batches
    ] == [0, 4]
    create_monitor().finish(input_dir)
    create_monitor().finish(input_dir)
    assert_rows_equal(
        FeatureSink(spark, job_dir).features.read(),
        expected(awkward_data, "stream_trend_features"),
    )
    assert_rows_equal(
        SpikeAlertSink(spark, job_dir).alerts.read(),
        expected(awkward_data, "stream_spike_alerts"),
    )
    with pytest.raises(RuntimeError, match="closed all days"):
        create_monitor().catch_up(stream_reports(spark, input_dir))


def test_running_monitor_emits_closed_days_and_keeps_only_open_days_in_state(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
            "spark.sql.session.timeZone": "Asia/Tokyo",
        }
    )
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    sink = FeatureSink(spark, str(tmp_path))
    monitor = ClosedDayMonitor(spark, str(tmp_path), [sink])
    query = monitor.start(
        stream_reports(spark, str(input_dir)), interval="100 milliseconds"
    )

    def process_reports(first_id, reports):
        pq.write_table(
            make_reports(spark, reports, first_id).toArrow(), input_dir / ".arriving"
        )
        (input_dir / ".arriving").rename(input_dir / f"{first_id}.parquet")
        query.processAllAvailable()
        return collect_sorted(sink.features.read(), "date", "confirmed")

    try:
        assert process_reports(
            0,
            [("A", None, offset, 10 * offset, moment(offset)) for offset in range(13)],
        ) == [(day(8), 80)]
        on_time = ("A", None, 9, 95, moment(12, 23.9))
        too_late = ("A", None, 9, 99, moment(13, 0))
        assert process_reports(
            100, [on_time, too_late, ("A", None, 13, 130, moment(13))]
        ) == [(day(8), 80), (day(9), 95)]
        assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 4
    finally:
        query.stop()
    monitor.finish(str(input_dir))
    assert collect_sorted(sink.features.read(), "confirmed") == [
        (80,),
        (95,),
        (100,),
        (110,),
        (120,),
        (130,),
    ]


def test_monitor_finish_completes_interrupted_batch(
    spark, tmp_path, stop_before_publishing
):
    input_dir = str(tmp_path / "inbox")
    make_reports(
        spark, [("A", None, offset, offset, moment(offset)) for offset in range(15)]
    ).write.parquet(input_dir)
    sink = FeatureSink(spark, str(tmp_path))
    monitor = ClosedDayMonitor(spark, str(tmp_path), [sink])
    stop_before_publishing("locations")
    with pytest.raises(StreamingQueryException):
        monitor.catch_up(stream_reports(spark, input_dir))
    monitor.finish(input_dir)
    assert collect_sorted(sink.features.read(), "confirmed") == [
        (count,) for count in range(8, 15)
    ]


def test_totals_job_writes_only_countries_in_current_batch(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    job = LatestTotalsJob(spark, str(tmp_path / "job"))
    first_batch = [
        (country, province, 1, 10, moment(1))
        for country in "ABC"
        for province in (None, "North")
    ]
    for batch_index, reports in enumerate(
        [first_batch, [("B", "North", 2, 25, moment(2))]]
    ):
        make_reports(spark, reports, 100 * batch_index).write.parquet(
            input_dir, mode="append"
        )
        job.catch_up(stream_reports(spark, input_dir))
    assert collect_sorted(job.totals.read(), "country", "confirmed") == [
        ("A", 20),
        ("B", 35),
        ("C", 20),
    ]
    assert collect_sorted(
        spark.read.parquet(job.totals.changes.folders()[-1]), "country"
    ) == [("B",)]


def test_slack_days_keeps_days_open_for_out_of_order_file(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    sink = FeatureSink(spark, str(tmp_path))
    monitor = ClosedDayMonitor(spark, str(tmp_path), [sink], slack_days=2)
    for offsets in ([*range(8), *range(9, 14)], [8, 14]):
        reports = [("A", None, offset, offset, moment(offset)) for offset in offsets]
        make_reports(spark, reports, first_id=100 * offsets[0]).write.parquet(
            input_dir, mode="append"
        )
        monitor.catch_up(stream_reports(spark, input_dir))
    assert collect_sorted(sink.features.read(), "date", "confirmed") == [(day(8), 8)]


@pytest.mark.parametrize(
    ("rows_per_day", "sizes"),
    [
        ([5] * 6, [10, 10, 10]),
        ([1, 1, 1, 90], [2, 1, 90]),
        ([90, 1, 1], [90, 1, 1]),
        ([4], [4]),
        ([], []),
    ],
)
def test_split_by_time_respects_day_boundaries_and_preserves_row_count(
    spark, rows_per_day, sizes
):
    reports = [
        ("A", None, 0, 1, moment(offset, 0))
        for offset, count in enumerate(rows_per_day)
        for _ in range(count)
    ]
    assert [
        df.count()
        for df in split_by_time(
            make_reports(spark, reports), "published_at", 3
        ).values()
    ] == sizes


def test_release_ingest_counts_each_file_once_across_batches(
    spark, awkward_data, tmp_path, stop_before_publishing
):
    input_dir = str(tmp_path / "inbox")
    job_dir = str(tmp_path / "job")
    archive_df = read_csv_archive(spark, awkward_data)
    stop_before_publishing("summaries", passes=1)
    restarts = []
    for is_first_batch in (True, False):
        restore_files(
            archive_df.filter(col("file_id").isin(2, 3, 9) == is_first_batch), input_dir
        )
        restarts.append(
            run_with_restarts(
                lambda: ReleaseIngestJob(spark, job_dir),
                stream_release_text(spark, input_dir),
            )
        )
    job = ReleaseIngestJob(spark, job_dir)
    assert restarts == [0, 1]
    assert_rows_equal(
        job.summaries.read(), expected(awkward_data, "stream_csv_releases")
    )
    expected_quarantine = expected(awkward_data, "wide_csv_validation").select(
        ["release_date", "reason"]
    )
    assert_rows_equal(
        job.quarantine.read().select("release_date", "reason"), expected_quarantine
    )
