"""Test warning rule metrics against a brute-force reference that pairs every warning with every breakout."""

from statistics import median

import pytest
from pytest import approx

from casetide.keys import LOCATION_KEYS
from casetide.operators.alerts import detect_expanding_window_spikes
from casetide.operators.breakouts import detect_level_shifts
from casetide.operators.change_points import segment_by_level
from casetide.operators.warning_quality import compare_warnings
from casetide.operators.weekday_norm import detect_weekday_anomalies, weekday_steps
from casetide.plans.alerts.queries import warning_comparison
from casetide.plans.inputs import load_sheet_features
from casetide.session import create_small_dataframe
from tests.builders import day, collect_sorted

SEGMENTS_SCHEMA = (
    "country string, province string, start_date date, is_breakout boolean"
)


def brute_force_warning_metrics(rule_name, warnings, breakouts):
    def get_delay_days(warning, breakout):
        return (warning[1] - breakout[1]).days

    same_country_pairs = [
        (warning, breakout)
        for warning in warnings
        for breakout in breakouts
        if warning[0] == breakout[0]
    ]
    matches = [pair for pair in same_country_pairs if -7 <= get_delay_days(*pair) <= 14]
    detected = {breakout for _, breakout in matches}
    timely = {warning for warning, _ in matches}
    delays = [
        min(get_delay_days(*pair) for pair in matches if pair[1] == breakout)
        for breakout in detected
    ]
    recall = approx(len(detected) / len(breakouts))
    precision = approx(len(timely) / len(warnings))
    return (
        rule_name,
        len(breakouts),
        len(detected),
        recall,
        median(delays),
        len(warnings),
        len(timely),
        precision,
    )


def test_warning_comparison_matches_brute_force(spark, small_data):
    features_df = spark.createDataFrame(
        load_sheet_features(spark, small_data).toArrow()
    )
    breakouts = collect_sorted(
        segment_by_level(features_df).filter("is_breakout"), "country", "start_date"
    )
    rules = {
        "breakout": detect_level_shifts(features_df).filter("is_breakout"),
        "seasonal": detect_weekday_anomalies(weekday_steps(features_df)),
        "spike": detect_expanding_window_spikes(features_df),
    }
    expected = [
        brute_force_warning_metrics(
            name, collect_sorted(df, "country", "date"), breakouts
        )
        for name, df in rules.items()
    ]
    assert collect_sorted(warning_comparison(spark, small_data)) == expected


def test_handles_window_boundaries_duplicates_overlaps_null_keys_and_no_warnings(spark):
    def make_warnings(*offsets):
        return create_small_dataframe(
            spark,
            [("A", None, day(offset)) for offset in offsets],
            "country string, province string, date date",
        )

    segment_rows = [
        ("A", None, day(20), True),
        ("A", None, day(38), True),
        ("A", None, day(70), False),
    ]
    segments_df = create_small_dataframe(
        spark,
        [*segment_rows, ("A", "North", day(20), True), ("B", None, day(20), True)],
        SEGMENTS_SCHEMA,
    )
    rules = {
        "edges": make_warnings(12, 13, 52, 53, 70),
        "never": make_warnings(),
        "shared": make_warnings(33, 33),
    }
    assert collect_sorted(compare_warnings(rules, segments_df, keys=LOCATION_KEYS)) == [
        ("edges", 4, 2, 0.5, 3.5, 5, 2, 0.4),
        ("never", 4, 0, 0, None, 0, 0, None),
        ("shared", 4, 2, 0.5, 4, 1, 1, 1),
    ]


def test_requires_at_least_one_rule(spark):
    with pytest.raises(ValueError, match="a rule"):
        compare_warnings({}, create_small_dataframe(spark, [], SEGMENTS_SCHEMA))
