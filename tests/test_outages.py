"""Tests for country-level outage detection against hand-computed results and an hour-by-hour SQL reference."""

import random

import pyarrow.parquet as pq
import pytest

from casetide.operators.silences import (
    get_first_report_times,
    detect_outages,
    detect_silences,
)
from casetide.plans.quality.queries import country_outages
from tests.builders import moment, make_reports, collect_sorted
from tests.compare import assert_rows_equal, expected


def feed(spark, report_days):
    """Build reports published at 20:00 on the given days for each location."""
    return make_reports(
        spark,
        [
            (*location, 0, 1, moment(offset))
            for location, days in report_days.items()
            for offset in days
        ],
    )


def test_outage_lasts_while_at_least_half_of_known_locations_are_silent(
    spark, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Kolkata"})
    report_days = {
        ("A", None): [0, *range(10, 21)],
        ("A", "x"): [0, 1, *range(12, 22)],
        ("A", "y"): range(31),
        ("Alone", None): [0],
        ("Growing", "x"): [0],
        ("Growing", "y"): [0],
        **{("Growing", str(n)): range(6 + n, 31) for n in range(3)},
    }
    reports_df = feed(spark, report_days)
    assert collect_sorted(
        detect_outages(detect_silences(reports_df), get_first_report_times(reports_df))
    ) == [
        ("A", moment(5, 21), moment(10, 21), 2, 3),
        ("A", moment(25, 21), None, 2, 3),
        ("Growing", moment(4, 21), moment(8, 21), 2, 4),
    ]
    assert collect_sorted(
        detect_outages(
            detect_silences(reports_df),
            get_first_report_times(reports_df),
            least_share=1,
            least_locations=1,
        )
    ) == [
        ("Alone", moment(4, 21), None, 1, 1),
        ("Growing", moment(4, 21), moment(6, 21), 2, 2),
    ]


def test_merges_thousands_of_silence_alarms_into_one_outage(spark):
    reports_df = feed(spark, {("A", str(n)): [0, 9] for n in range(3000)})
    assert collect_sorted(
        detect_outages(detect_silences(reports_df), get_first_report_times(reports_df))
    ) == [("A", moment(4, 21), moment(9, 21), 3000, 3000)]


def test_outages_in_sparse_feed_match_reference_sql(spark, tmp_path):
    rng = random.Random(3)
    locations = [
        (country, province)
        for country in "ABCD"
        for province in (None, "x", "y", "z", "")
    ]
    reports = [
        (*rng.choice(locations), 0, 1, moment(0, rng.randrange(3000) / 2))
        for _ in range(350)
    ]
    pq.write_table(
        make_reports(spark, reports + reports[:50]).toArrow(),
        tmp_path / "case_reports.parquet",
    )
    expected_outages = expected(str(tmp_path), "country_outages")
    assert expected_outages.num_rows > 10
    assert_rows_equal(country_outages(spark, str(tmp_path)), expected_outages)


def test_rejects_share_given_as_percentage(spark):
    reports_df = feed(spark, {})
    with pytest.raises(ValueError, match="share"):
        detect_outages(
            detect_silences(reports_df),
            get_first_report_times(reports_df),
            least_share=50,
        )
