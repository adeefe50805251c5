"""Tests for single-pass, per-partition report deltas against separate deduplicate, diff and aggregate steps."""

import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, isnotnull, isnull, max_by

from casetide.keys import LOCATION_KEYS
from casetide.operators.report_steps import compute_report_deltas
from casetide.operators.reports import (
    aggregate_country_changes,
    current_reports,
    with_change,
)
from tests.builders import day, moment, make_reports, collect_sorted


def test_summed_deltas_match_changes_in_current_reports(spark):
    rng = random.Random(5)
    locations = [
        (country, province) for country in "ABC" for province in (None, "", "x", "Île")
    ]
    baseline_reports = [
        (*location, -1, rng.randrange(50), None)
        for location in [*locations[::2], ("D", None)]
    ]
    new_reports = [
        (
            *rng.choice(locations),
            rng.randrange(20),
            rng.randrange(2**55),
            moment(20, rng.randrange(2)),
        )
        for _ in range(400)
    ]
    reports_df = make_reports(spark, new_reports + baseline_reports).union(
        make_reports(spark, new_reports[:50])
    )
    deltas_df = compute_report_deltas(reports_df.repartition(16, *LOCATION_KEYS))
    current_df = with_change(current_reports(reports_df))

    actual_df = (
        deltas_df.select("country", inline("days"))
        .groupBy("country", "date")
        .sum("change")
    )
    expected_df = aggregate_country_changes(
        current_df.filter(isnotnull("published_at"))
    )
    assert collect_sorted(actual_df) == collect_sorted(
        expected_df, "country", "date", "change"
    )
    latest_df = current_df.groupBy(*LOCATION_KEYS).agg(
        F.max("report_date"), max_by("confirmed", "report_date")
    )
    assert collect_sorted(
        deltas_df.filter(isnull("days")).drop("days")
    ) == collect_sorted(latest_df)


def test_emits_one_delta_row_per_country_per_partition(spark):
    reports_df = make_reports(
        spark,
        [
            ("A", str(n), offset, 2 * offset, moment(offset))
            for n in range(40)
            for offset in (1, 2, 5)
        ],
    )
    deltas_df = compute_report_deltas(reports_df.coalesce(1)).filter(isnotnull("days"))
    assert collect_sorted(deltas_df, "country", "days") == [
        ("A", [(day(1), 80), (day(2), 80), (day(5), 240)])
    ]


def test_raises_on_int64_delta_overflow(spark):
    reports_df = make_reports(
        spark, [("A", province, 0, 2**62, moment(0)) for province in "xyz"]
    )
    with pytest.raises(PythonException, match="64 bits"):
        compute_report_deltas(reports_df.coalesce(1)).collect()
