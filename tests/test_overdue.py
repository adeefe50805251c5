"""Tests for distinguishing overdue reports from gaps within a location's normal reporting cadence."""

import datetime as dt

import pytest

from casetide import cli
from casetide.operators.silences import (
    CadenceRule,
    last_report_time,
    overdue,
    detect_silences,
)
from casetide.streaming.silence import SilenceMonitor
from tests.builders import moment, make_reports, collect_sorted

WEEKLY_REPORT_DAYS = list(range(0, 43, 7))


def feed(spark, report_days):
    return make_reports(
        spark,
        [
            ("A", province, offset, 1, moment(offset))
            for province, days in report_days.items()
            for offset in days
        ],
    )


def collect_overdue(spark, report_days, since=0):
    reports_df = feed(spark, report_days)
    overdue_df = overdue(detect_silences(reports_df), last_report_time(reports_df))
    rows = collect_sorted(
        overdue_df, "province", "last_heard_at", "usual_hours", "overdue_at"
    )
    return [row for row in rows if row[1] >= moment(since)]


def test_weekly_reporter_is_overdue_only_before_cadence_is_learned_or_after_missed_week(
    spark,
):
    assert collect_overdue(spark, {None: [*WEEKLY_REPORT_DAYS, 56, 63, 63]}) == [
        *((None, moment(offset), None, moment(offset + 4)) for offset in (0, 7, 14)),
        (None, moment(42), 168, moment(52, 32)),
    ]


def test_cadence_is_tracked_per_location_and_expires(spark):
    report_days = {"weekly": range(0, 121, 7), "daily": [*range(50), *range(55, 120)]}
    report_days["once"] = [*WEEKLY_REPORT_DAYS, *range(43, 110)]
    assert collect_overdue(spark, report_days, since=15) == [
        ("daily", moment(49), None, moment(53)),
        ("once", moment(109), None, moment(113)),
    ]


@pytest.mark.parametrize(("last_day", "n_overdue"), [(52, 0), (53, 1)])
def test_open_silence_is_evaluated_as_of_latest_report_time(spark, last_day, n_overdue):
    assert (
        len(
            collect_overdue(
                spark, {"weekly": WEEKLY_REPORT_DAYS, "clock": [last_day]}, since=15
            )
        )
        == n_overdue
    )


def test_silence_monitor_identifies_overdue_open_alarms(
    spark, tmp_path, configure, capsys
):
    configure({"spark.sql.shuffle.partitions": "2"})
    feed(
        spark, {"weekly": WEEKLY_REPORT_DAYS, "daily": range(43), "clock": range(49)}
    ).write.parquet(f"{tmp_path}/inbox")
    cli.main(["silence", f"{tmp_path}/inbox", f"{tmp_path}/out", "--overdue"])
    assert "overdue_at" in capsys.readouterr().out
    monitor = SilenceMonitor(spark, f"{tmp_path}/out")
    assert collect_sorted(monitor.open_alarms(), "province") == [
        ("daily",),
        ("weekly",),
    ]
    deadline = moment(52, 32)
    assert collect_sorted(monitor.overdue_alarms(deadline), "province") == [("daily",)]
    assert (
        monitor.overdue_alarms(
            deadline.replace(tzinfo=dt.timezone(dt.timedelta(hours=-1)))
        ).count()
        == 2
    )


def test_cadence_rule_rejects_allowance_below_one():
    with pytest.raises(ValueError, match="allowance"):
        CadenceRule(allowance=0.5)
