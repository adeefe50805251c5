"""Tests that the streaming monitor's state size is independent of the number of reports in a batch."""

import pytest
from pyspark.sql.functions import col, date_add, lit, udf

from casetide.models.linear import LinearModel, Term
from casetide.sources.feeds import stream_reports
from casetide.storage.table import Table
from casetide.streaming import outputs
from casetide.streaming.monitor import ClosedDayMonitor
from tests.builders import day, moment, make_reports, totals, collect_sorted

NUM_PROVINCES = 30
COUNTS = totals([10, 11, 12] * 5 + [900] + [10] * 4)


@pytest.fixture(scope="module")
def monitored(spark, tmp_path_factory):
    """Return a monitor's directory, sinks and state metrics after one input batch that closes days up to 16."""
    base_dir = str(tmp_path_factory.mktemp("monitor"))
    reports = [
        ("A", str(n), offset, count, moment(offset))
        for n in range(NUM_PROVINCES)
        for offset, count in enumerate(COUNTS)
    ]
    make_reports(spark, reports).write.parquet(f"{base_dir}/inbox")
    sinks = {
        "model": outputs.PredictionSink(
            spark, base_dir, LinearModel(0.0, (Term("lag_1", 1.0, 0.0, 1.0),), 1)
        ),
        "log": outputs.FeatureSink(spark, base_dir),
        "spikes": outputs.SpikeAlertSink(spark, base_dir),
    }
    query = ClosedDayMonitor(spark, base_dir, list(sinks.values())).start(
        stream_reports(spark, f"{base_dir}/inbox")
    )
    query.awaitTermination()
    return (
        base_dir,
        sinks,
        [progress["stateOperators"][0] for progress in query.recentProgress],
    )


def test_scoring_uses_one_state_row_per_day(monitored):
    _, sinks, state_metrics = monitored
    assert max(metrics["numRowsTotal"] for metrics in state_metrics) == len(COUNTS)
    assert collect_sorted(sinks["model"].predictions.read())[-1] == (
        "A",
        day(16),
        900 * NUM_PROVINCES,
        12 * NUM_PROVINCES,
    )


def test_only_reports_for_open_days_remain_pending(spark, monitored):
    pending_df = Table(spark, f"{monitored[0]}/waiting").read()
    assert collect_sorted(pending_df.groupBy("report_date").count()) == [
        (day(offset), NUM_PROVINCES) for offset in range(17, 21)
    ]


def test_logs_features_without_storing_reports_in_state(monitored):
    _, sinks, state_metrics = monitored
    assert sum(metrics["numRowsRemoved"] for metrics in state_metrics) == 17
    assert collect_sorted(sinks["log"].features.read(), "confirmed") == [
        (count * NUM_PROVINCES,) for count in COUNTS[8:17]
    ]


def test_emits_spike_alert_without_storing_reports_in_state(monitored):
    _, sinks, state_metrics = monitored
    assert sum(metrics["numRowsUpdated"] for metrics in state_metrics) == len(COUNTS)
    assert collect_sorted(sinks["spikes"].alerts.read(), "date") == [(day(16),)]


def test_spike_alert_sink_evaluates_each_moving_average_once(spark, tmp_path):
    udf_calls = spark.sparkContext.accumulator(0)

    @udf("double")
    def average(offset):
        udf_calls.add(1)
        return 100.0 if offset == 9 else float(offset % 2)

    date = date_add(lit(day(0)), col("id").cast("int"))
    sink = outputs.SpikeAlertSink(spark, str(tmp_path))
    sink.add(
        spark.range(10)
        .select(lit("A"), date, average("id"))
        .toDF("country", "date", "ma_7"),
        "0",
    )
    assert udf_calls.value == 10
    assert collect_sorted(sink.alerts.read(), "date", "baseline_rows") == [(day(9), 9)]


def test_window_features_are_not_cached_for_single_sink(spark, tmp_path, capsys):
    class ExplainingFeatureSink(outputs.FeatureSink):
        def add(self, features, batch):
            features.explain()
            super().add(features, batch)

    sink = ExplainingFeatureSink(spark, str(tmp_path))
    reports_df = make_reports(
        spark,
        [
            ("A", None, offset, count, moment(offset))
            for offset, count in enumerate(COUNTS)
        ],
    )
    ClosedDayMonitor(spark, str(tmp_path), [sink])._close(reports_df, "0")
    uncached_plan = capsys.readouterr().out.split("InMemoryTableScan")[0]
    assert "Window" in uncached_plan and uncached_plan.count("Exchange") == 1
    assert collect_sorted(sink.features.read(), "confirmed") == [
        (count,) for count in COUNTS[8:]
    ]
