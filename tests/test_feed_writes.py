"""Test that report and feature writes avoid unnecessary dictionary encoding and shuffles."""

import pyarrow.parquet as pq

from casetide.sources.feeds import replay, stream_reports
from casetide.streaming.monitor import ClosedDayMonitor
from casetide.streaming.outputs import FeatureSink
from tests.builders import day, moment, make_reports, collect_sorted


def test_staged_reports_dictionary_encode_only_location_and_date_columns(
    spark, tmp_path
):
    reports = make_reports(
        spark,
        [
            ("A", str(n), offset, 7, moment(offset))
            for n in range(100)
            for offset in range(3)
        ],
    ).coalesce(1)
    input_dir = str(tmp_path / "inbox")
    assert list(replay(reports, "published_at", input_dir, deliveries=1)) == [day(2)]
    ClosedDayMonitor(spark, str(tmp_path), []).catch_up(
        stream_reports(spark, input_dir)
    )
    for subdir in ("inbox", "waiting"):
        (file_metadata,) = (
            metadata
            for metadata in map(
                pq.read_metadata, (tmp_path / subdir).rglob("*.parquet")
            )
            if metadata.num_rows
        )
        columns = file_metadata.row_group(0).to_dict()["columns"]
        dictionary_columns = {
            column["path_in_schema"]
            for column in columns
            if column["has_dictionary_page"]
        }
        assert (file_metadata.num_rows, dictionary_columns) == (
            300,
            {"country", "province", "report_date"},
        )


def test_features_are_written_without_repartitioning(spark, tmp_path):
    features = spark.range(0, 120, numPartitions=3).selectExpr(
        "string(id div 40) AS country",
        "date_add(DATE '2024-01-01', int(id % 40)) AS date",
    )
    sink = FeatureSink(spark, str(tmp_path))
    sink.add(features, "0")
    assert collect_sorted(sink.features.read()) == collect_sorted(features)
    assert sink.features.partitions() == ["202401", "202402"]
    assert [
        len(pq.read_table(path)["country"].unique())
        for path in tmp_path.rglob("*.parquet")
    ] == [1] * 6
