"""Tests for wide-format inputs: the typed sheet, CSV lines and CSV files."""

import datetime as dt
import gzip
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring_index

from casetide.jobs.csv_export import publish_wide_csv, restore_files
from casetide.jobs.ingest import load_csv_folder
from casetide.operators.releases import ARCHIVE_FILE_KEYS
from casetide.operators.reports import reports_to_panel
from casetide.operators.sharding import BROADCAST_BYTES_CONFIG_KEY
from casetide.operators.sheet import sheet_to_panel
from casetide.operators.wide_csv import (
    accepted_panel,
    validate_files,
    validate_lines,
    rejected_lines,
    render_reports,
    tally_files,
)
from casetide.session import create_small_dataframe
from casetide.sources.csv_files import read_text
from casetide.sources.tables import read_csv_archive, read_reports
from casetide.storage.scratch import cached
from casetide.storage.table import Table
from tests.builders import make_archive, day, moment, make_reports, collect_sorted
from tests.compare import assert_rows_equal

HEADER = "Province/State,Country/Region,Lat,Long,1/22/20,1/23/20,1/24/20"


def test_sheet_without_optional_columns_is_summed(spark):
    rows = [("A", 1, None), ("A", 2, None), (None, 9, 9), ("", 9, 9)]
    sheet_df = create_small_dataframe(
        spark, rows, "country string, d_12_31_99 int, d_01_02_00 bigint"
    )
    assert collect_sorted(sheet_to_panel(sheet_df)) == [
        ("A", dt.date(2000, 1, 2), 0),
        ("A", dt.date(2099, 12, 31), 3),
    ]


def test_sheet_without_date_columns_returns_no_rows(spark):
    assert (
        sheet_to_panel(
            create_small_dataframe(spark, [("A",)], "country string")
        ).collect()
        == []
    )


@pytest.mark.parametrize("column", ["notes", "d_2_30_24", "d_1_1_2024", "d_01_01_24"])
def test_sheet_with_invalid_or_duplicate_date_column_is_rejected(spark, column):
    with pytest.raises(ValueError, match="date"):
        sheet_to_panel(
            create_small_dataframe(
                spark, [], f"country string, d_1_1_24 bigint, {column} bigint"
            )
        )


def test_validate_lines_reports_first_matching_rejection_reason(spark):
    # The errors in these lines are synthetic.
    reason_by_line = {
        ',"Beta, East",,,,5,"4"': None,
        ',"Say ""hi""",north,east,-1,,007': None,
        ", ,,,1,2,999999999999999": None,
        "": "malformed",
        ",A,,,1,2": "malformed",
        ",,,,x,2,3,4": "malformed",
        ',"A,,,1,2,3': "malformed",
        ',"A" ,,,1,2,3': "malformed",
        ",A,,,1,2,3\n": "malformed",
        ',"",,,x,2,3': "no_country",
        ',A,,,1,2,"1,204"': "bad_count",
        ",A,,,1,2,1000000000000000": "bad_count",
        HEADER: "bad_count",
    }
    validated_df = validate_lines(
        make_archive(spark, [HEADER, *reason_by_line]), ARCHIVE_FILE_KEYS
    )
    expected = [
        (line_no, reason and text, reason)
        for line_no, (text, reason) in enumerate(reason_by_line.items(), start=2)
    ]
    assert collect_sorted(validated_df, "line_no", "line_text", "reason") == expected
    assert collect_sorted(
        accepted_panel(validated_df).filter(col("date") == day(2)),
        "country",
        "confirmed",
    ) == [
        (" ", 999999999999999),
        ("Beta, East", 4),
        ('Say "hi"', 7),
    ]


def test_parses_lines_with_thousands_of_quoted_fields_and_very_long_names(spark):
    dates = [f"{date.month}/{date.day}/{date:%y}" for date in map(day, range(4000))]
    country = 'ab"' * 20_000
    lines = [
        ",".join(["Country/Region", *dates]),
        '"' + country.replace('"', '""') + '"' + ',"5"' * len(dates),
    ]
    panel_df = accepted_panel(
        validate_lines(make_archive(spark, lines), ARCHIVE_FILE_KEYS)
    )
    assert collect_sorted(panel_df.groupBy("country").agg(F.sum("confirmed"))) == [
        (country, 20_000)
    ]


def test_loading_mixed_csv_files_writes_sorted_output_and_overwrites_on_rerun(
    spark, tmp_path
):
    input_dir = tmp_path / "in put"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    lines = [
        HEADER,
        "North,Alpha,1,2,1,3,6",
        "South,Alpha,1,2,2,,4",
        "Orphan,,0,0,9,9,9",
    ]
    (input_dir / "a.csv").write_bytes("\r\n".join(lines).encode())
    (input_dir / "b.csv.gz").write_bytes(
        gzip.compress('1/24/20,Country/Region\n4,"Île, East"\n1,Alpha\n'.encode())
    )
    (input_dir / "empty.csv").touch()
    expected = [
        ("Alpha", day(0), 3),
        ("Alpha", day(1), 3),
        ("Alpha", day(2), 11),
        ("Île, East", day(2), 4),
    ]
    assert (
        collect_sorted(load_csv_folder(spark, str(input_dir), output_dir)) == expected
    )
    (panel_dir,) = Table(spark, f"{output_dir}/panel").folders()
    files = sorted(Path(panel_dir).glob("part-*"))
    assert [
        tuple(row.values()) for file in files for row in pq.read_table(file).to_pylist()
    ] == expected
    quarantine = Table(spark, f"{output_dir}/quarantine")
    assert collect_sorted(quarantine.read(), "line_no", "line_text", "reason") == [
        (4, "Orphan,,0,0,9,9,9", "no_country")
    ]

    (input_dir / "a.csv").write_text(HEADER)
    assert collect_sorted(
        load_csv_folder(spark, str(input_dir), output_dir), "confirmed"
    ) == [(1,), (4,)]
    assert quarantine.read().isEmpty()


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "-1"])
def test_line_numbers_are_preserved_across_input_splits(
    spark, tmp_path, configure, broadcast_bytes
):
    (tmp_path / "in").mkdir()
    lines = [
        "Country/Region,20200122",
        *(f"A,{'x' * (line_no % 7 == 0)}{line_no}" for line_no in range(2, 5001)),
    ]
    (tmp_path / "in" / "long.csv").write_text("\n".join([*lines, lines[0]]))
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            BROADCAST_BYTES_CONFIG_KEY: broadcast_bytes,
        }
    )
    panel_df = load_csv_folder(spark, str(tmp_path / "in"), str(tmp_path), "yyyyMMdd")
    assert collect_sorted(panel_df) == [
        ("A", day(0), sum(line_no for line_no in range(2, 5001) if line_no % 7))
    ]
    expected = [
        *((line_no, f"A,x{line_no}") for line_no in range(7, 5001, 7)),
        (5001, lines[0]),
    ]
    assert (
        collect_sorted(
            Table(spark, f"{tmp_path}/quarantine").read(), "line_no", "line_text"
        )
        == expected
    )


def test_validate_files_avoids_shuffle_and_drops_raw_text_of_valid_lines(
    spark, tmp_path, configure
):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n,A,,,1,2,3\nbroken")
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    validated_df = validate_files(read_text(spark, str(tmp_path)))
    plan = validated_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan text") == 1 and not re.search(r"\bExchange|Sort", plan)
    assert collect_sorted(
        validated_df.filter("reason IS NULL"), "country", "line_text"
    ) == [("A", None)]
    with cached(validated_df):
        for consumer in (accepted_panel, tally_files):
            leaves = (
                consumer(validated_df)
                ._jdf.queryExecution()
                .executedPlan()
                .collectLeaves()
            )
            assert {leaves.apply(i).nodeName() for i in range(leaves.size())} == {
                "InMemoryTableScan"
            }


def test_split_and_unsplit_restored_files_match_archive(spark, awkward_data, tmp_path):
    archive_df = read_csv_archive(spark, awkward_data).filter(
        "release_date = '2024-03-04'"
    )
    expected_df = validate_lines(archive_df, ARCHIVE_FILE_KEYS)
    quarantines = []
    for lines_per_file in (2, 1000):
        restore_dir = tmp_path / str(lines_per_file)
        restore_files(archive_df, str(restore_dir), lines_per_file)
        with cached(validate_files(read_text(spark, str(restore_dir)))) as validated_df:
            counts_df = (
                tally_files(validated_df)
                .groupBy("reason")
                .agg(F.sum("lines").alias("count"))
            )
            assert_rows_equal(counts_df, expected_df.groupBy("reason").count())
            assert_rows_equal(accepted_panel(validated_df), accepted_panel(expected_df))
            relative_path = substring_index("file", "/", -2)
            quarantines.append(
                collect_sorted(
                    rejected_lines(tally_files(validated_df)).withColumn(
                        "file", relative_path
                    )
                )
            )
    assert (
        max(
            len(path.read_bytes().splitlines())
            for path in (tmp_path / "2").rglob("part-*")
        )
        == 3
    )
    assert quarantines[0] == quarantines[1]


def test_quarantine_preserves_archived_line_number_and_text_across_part_files(
    spark, tmp_path
):
    files = [
        [HEADER, *[",A,,,1,2,3"] * 5, "cut short"],
        ["No header", "one", "two", "three"],
    ]
    restore_files(make_archive(spark, *files), str(tmp_path / "in"), lines_per_file=2)
    load_csv_folder(spark, str(tmp_path / "in"), str(tmp_path))
    quarantine_df = (
        Table(spark, f"{tmp_path}/quarantine")
        .read()
        .withColumn("file", substring_index("file", "/", -1))
    )
    bad_header_rows = [
        ("file=1", line_no, text, "bad_header")
        for line_no, text in enumerate(files[1], start=1)
    ]
    assert collect_sorted(quarantine_df) == [
        ("file=0", 7, "cut short", "malformed"),
        *bad_header_rows,
    ]


def test_published_csv_round_trips_to_panel_of_latest_feed(spark, small_data, tmp_path):
    reports_df = read_reports(spark, small_data)
    csv_dir = tmp_path / "csv"
    publish_wide_csv(render_reports(reports_df).repartition(3), str(csv_dir))
    contents = [path.read_text(encoding="utf-8") for path in csv_dir.glob("*.csv")]
    assert len(contents) == 3 and all(
        text.startswith("Province/State,Country/Region,4/") for text in contents
    )
    expected_df = reports_to_panel(reports_df).select("country", "date", "confirmed")
    loaded_df = load_csv_folder(spark, str(csv_dir), str(tmp_path / "loaded"))
    assert_rows_equal(
        loaded_df.join(expected_df, ["country", "date"], "left_semi"), expected_df
    )

    publish_wide_csv(
        render_reports(make_reports(spark, [("New", None, 0, 5, moment(0))])),
        str(csv_dir),
    )
    assert collect_sorted(
        load_csv_folder(spark, str(csv_dir), str(tmp_path / "loaded"))
    ) == [("New", day(0), 5)]
    assert Table(spark, str(tmp_path / "loaded" / "quarantine")).read().isEmpty()


def test_republishing_overwrites_files_even_with_no_reports(spark, tmp_path):
    def publish_and_read(reports):
        publish_wide_csv(
            render_reports(make_reports(spark, reports)), str(tmp_path / "csv")
        )
        return [
            path.read_text(encoding="utf-8")
            for path in (tmp_path / "csv").glob("[!.]*")
        ]

    assert publish_and_read([('A "B"', "", 0, 5, moment(0))]) == [
        'Province/State,Country/Region,1/22/20\n,"A ""B""",5\n'
    ]
    assert publish_and_read([]) == ["Province/State,Country/Region\n"]
