"""Test that reports are shuffled once into size-bounded partitions and written without repartitioning."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import explode, lit, sequence

from casetide.functions.calendar import year_month
from casetide.jobs.feature_store import FeatureStore
from casetide.jobs.ingest import clean_reports
from casetide.jobs.merges import upsert_reports
from casetide.keys import PARTITION_KEY, LOCATION_KEYS
from casetide.operators import lanes
from casetide.operators.reports import current_reports
from casetide.streaming.boards import RiskLeaderboardJob
from casetide.streaming.landing import ReportIngestJob
from tests.builders import moment, make_reports, collect_sorted
from tests.test_query_plans import get_executed_plan


@pytest.fixture
def feed(spark, monkeypatch):
    """Lower the partition row limit and return enough reports to fill ten partitions."""
    monkeypatch.setattr(lanes, "MOST_ROWS_PER_LANE", 400)
    return make_reports(
        spark,
        [
            (f"C{n}", None, offset, n * offset**2, moment(offset))
            for n in range(200)
            for offset in range(20)
        ],
    )


@pytest.fixture
def written(monkeypatch, configure):
    """Capture the physical plan of the latest write to each table, keyed by table name."""
    configure({"spark.sql.adaptive.enabled": "false"})
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        plans[path.split("/")[-3]] = get_executed_plan(writer._df)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def shuffles(plan: str) -> int:
    return len(re.findall("- Exchange ", plan))


def test_heavily_duplicated_report_does_not_skew_partitions(feed):
    duplicates_df = (
        feed.filter("report_id = 7")
        .withColumn("copy", explode(sequence(lit(1), lit(3000))))
        .drop("copy")
    )
    reducer_inputs = []
    partitioner = lanes.BalancedPartitioner(
        feed.union(duplicates_df), LOCATION_KEYS, year_month("report_date")
    )
    current_df = partitioner.reduced(
        lambda df: reducer_inputs.append(df) or current_reports(df)
    )
    assert collect_sorted(current_df.drop(PARTITION_KEY)) == collect_sorted(
        current_reports(feed)
    )
    assert (
        max(
            size
            for _, size in reducer_inputs[-1].groupBy(PARTITION_KEY).count().collect()
        )
        < 2 * 400
    )


def test_leaderboard_shuffles_reports_once_and_does_not_shuffle_feature_rows(
    spark, feed, written, tmp_path
):
    RiskLeaderboardJob(spark, str(tmp_path)).apply(feed, "0")
    assert (shuffles(written["reports"]), shuffles(written["features"])) == (1, 3)


def test_features_written_once_are_read_without_shuffle(spark, feed, tmp_path):
    store = FeatureStore(spark, str(tmp_path))
    store.merge(feed, "first")
    assert (
        shuffles(get_executed_plan(store.features.read())),
        store.features.read().count(),
    ) == (0, 200 * 12)


def test_upsert_shuffles_once_and_limits_output_file_count(
    spark, feed, written, tmp_path
):
    upserted_df = upsert_reports(spark, {"all": feed}, f"{tmp_path}/current")
    assert shuffles(written["current"]) == 1 and len(upserted_df.inputFiles()) <= 10 + 1
    assert collect_sorted(upserted_df) == collect_sorted(current_reports(feed))


def test_clean_reports_does_not_aggregate_before_repartitioning(
    feed, written, tmp_path
):
    clean_reports(feed, str(tmp_path))
    _, pre_shuffle_plan = re.split(
        r"Exchange hashpartitioning\(report_id#\w+, 10\)", written["reports"]
    )
    assert "Aggregate" not in pre_shuffle_plan


def test_ingest_job_does_not_aggregate_before_repartitioning(
    spark, feed, written, tmp_path
):
    ReportIngestJob(spark, str(tmp_path)).apply(feed, "0")
    _, pre_shuffle_plan = re.split(
        r"Exchange hashpartitioning\(report_id#\w+, 10\)",
        written["reports"],
        maxsplit=1,
    )
    assert "Aggregate" not in pre_shuffle_plan
