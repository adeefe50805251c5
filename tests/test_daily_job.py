import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from casetide import cli
from casetide.jobs import daily
from casetide.jobs.dashboard import Dashboard
from casetide.jobs.summary import SUMMARY_COUNTS
from casetide.operators.features import with_trend_features
from casetide.operators.risk import with_risk
from casetide.plans.catalog import discover_queries
from casetide.storage.table import Table
from casetide.streaming.boards import LatestTotalsJob
from tests.builders import day, moment, make_panel, make_reports, totals, collect_sorted
from tests.compare import assert_rows_equal, expected


def test_run_without_training_rows_writes_other_outputs_and_picks_up_updated_input(
    spark, tmp_path, capsys
):
    (tmp_path / "in").mkdir()
    command = [
        "daily",
        str(tmp_path / "in"),
        str(tmp_path / "out"),
        "--country",
        "A",
        "--date-format",
        "yyyy-MM-dd",
    ]
    command.append("--choose-model")
    for count in (2, 70):
        (tmp_path / "in" / "cases.csv").write_text(
            f"Country/Region,1969-12-31,1970-01-01\nA,1,{count}\n"
        )
        cli.main(command)
    assert "panel_rows" in capsys.readouterr().out
    assert Table(spark, str(tmp_path / "out" / "selection")).read().isEmpty()
    assert collect_sorted(daily.build_run_report(spark, str(tmp_path / "out"))) == [
        (2, *[0] * 8, *[None] * 4)
    ]
    assert collect_sorted(
        Table(spark, str(tmp_path / "out" / "panel")).read(), "confirmed"
    ) == [(1,), (70,)]
    summary = json.loads((tmp_path / "out" / "summary.json").read_text())
    assert (
        summary.keys() == {"generated_at", "top_10_high_risk", *SUMMARY_COUNTS}
        and summary["top_10_high_risk"] == []
    )


def test_dashboard_rerun_clears_stale_data_from_skipped_tables(spark, tmp_path):
    features = with_trend_features(
        make_panel(spark, {"A": totals(range(12)), "B": totals(range(10))})
    )
    dashboard = Dashboard(spark, str(tmp_path))
    dashboard.publish(with_risk(features), "A")
    assert dashboard.risk.read().count() == 5 and not (tmp_path / "importance").exists()
    dashboard.publish(features, "B")
    assert (
        collect_sorted(dashboard.history(), "country", "risk_score")
        == [("B", None)] * 3
    )
    dashboard.publish(with_risk(features), "a")
    assert dashboard.history().isEmpty()


def test_release_overwrites_previous_release_and_writes_summary_last(
    spark, tmp_path, stop_before_publishing
):
    def publish(release_offset, series):
        Dashboard(spark, str(tmp_path)).publish_release(
            make_panel(spark, series), day(release_offset)
        )

    def read_summary():
        return json.loads((tmp_path / "summary.json").read_text())

    spike = totals([1] * 40 + [900])
    publish(50, {"Kept": spike, "Dropped": spike, "Also dropped": spike})
    stop_before_publishing("alerts")
    with pytest.raises(InterruptedError):
        publish(57, {"Kept": spike})
    assert read_summary()["total_alerts"] == 3
    for _ in range(2):
        publish(57, {"Kept": spike})
    for table_name, n_rows in (("trend", 34), ("risk", 34), ("alerts", 1)):
        rows = pq.read_table(tmp_path / table_name).to_pylist()
        assert [(row["country"], row["release_date"]) for row in rows] == [
            ("Kept", day(57))
        ] * n_rows
    assert read_summary()["total_alerts"] == 1
    assert sorted(path.name for path in tmp_path.iterdir() if path.is_dir()) == [
        "alerts",
        "risk",
        "trend",
    ]


def test_cli_lists_and_runs_queries(spark, small_data, tmp_path, capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        discover_queries()
    )
    cli.main(
        ["query", "notices_to_panel", small_data, "--output", str(tmp_path / "result")]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "result")),
        expected(small_data, "notices_to_panel"),
    )


def test_cli_runs_streaming_jobs(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    make_reports(
        spark, [("A", None, offset, offset, moment(offset)) for offset in range(14)]
    ).write.parquet(input_dir)
    cli.main(["stream", "totals", input_dir, str(tmp_path / "a")])
    cli.main(["monitor", input_dir, str(tmp_path / "b")])
    assert collect_sorted(
        LatestTotalsJob(spark, str(tmp_path / "a")).totals.read(), "confirmed"
    ) == [(13,)]
    assert collect_sorted(
        Table(spark, str(tmp_path / "b" / "features")).read(), "confirmed"
    ) == [(8,), (9,)]
    cli.main(["monitor", input_dir, str(tmp_path / "b"), "--finish"])
    assert Table(spark, str(tmp_path / "b" / "features")).read().count() == 6
    with pytest.raises(SystemExit, match="no model"):
        cli.main(
            [
                "monitor",
                input_dir,
                str(tmp_path / "c"),
                "--models",
                str(tmp_path / "none"),
            ]
        )
