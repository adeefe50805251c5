"""Test features, risk scores and snapshots on small series with hand-computed results."""

import datetime as dt
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from casetide.functions.calendar import year_month
from casetide.functions.numeric import min_max_scale, round_half_even
from casetide.functions.risk import DEFAULT_RULE, RiskRule
from casetide.operators.alerts import spike_alerts, with_z_scores
from casetide.operators.digest import digest, build_snapshot_from_digests
from casetide.operators.features import LOOKBACK_ROWS, with_trend_features
from casetide.operators.risk import backfill_risk_scores, with_risk
from casetide.operators.snapshot import (
    compare_weekly_label_counts,
    latest_snapshot,
    build_leaderboard,
    build_risk_summary,
)
from casetide.session import create_small_dataframe
from tests.builders import day, make_panel, totals, collect_sorted
from tests.compare import assert_rows_equal

SERIES = {
    "Flat": totals([10] * 11),
    "Ramp": totals(range(1, 12)),
    "Revised": [0, 10, 20, 30, 40, 50, 60, 70, 80, 75, 95, 105],
    "Short": range(8),
    "Zero": [0] * 12,
}
ONSET = {"Onset": [0] * 9 + [7, 14, 21]}

COLUMNS = "daily_new_cases ma_7 ma_14 growth_rate case_acceleration doubling_time lag_1 lag_7 risk_score z_score"
EXPECTED_FEATURES = {
    "Flat": [
        (10, 10, 10, 0, None, 693.4937, 10, 10, None, None),
        (10, 10, 10, 0, 0, 693.4937, 10, 10, 31.1111, None),
        (10, 10, 10, 0, 0, 693.4937, 10, 10, 33.3333, None),
        (10, 10, 10, 0, 0, 693.4937, 10, 10, 40, None),
    ],
    "Ramp": [
        (8, 5, 4.5, 400, None, 0.4307, 7, 1, None, -1.1619),
        (9, 6, 5, 300, -100, 0.5, 8, 2, 49.1111, -0.3873),
        (10, 7, 5.5, 250, -50, 0.5533, 9, 3, 49.3333, 0.3873),
        (11, 8, 6, 220, -30, 0.5959, 10, 4, 56, 1.1619),
    ],
    "Revised": [
        (10, 10, 10, 0, None, 693.4937, 10, 10, None, 0.5),
        (0, 8.5714, 8.8889, -14.2857, -14.2857, 693.4937, 10, 10, 26.8254, -1.5),
        (20, 10, 10, 0, 14.2857, 693.4937, 0, 10, 53.3333, 0.5),
        (10, 10, 10, 0, 0, 693.4937, 20, 10, 40, 0.5),
    ],
    "Zero": [(0, 0, 0, None, None, None, 0, 0, None, None)] * 4,
}


def scored(spark, series, zero_base="null", rule=DEFAULT_RULE):
    return with_risk(
        with_trend_features(make_panel(spark, series), zero_base=zero_base), rule
    )


def collect_country_column(df, country, column):
    return [
        value
        for _, value in collect_sorted(
            df.filter(col("country") == country), "date", column
        )
    ]


def test_features_scores_and_z_scores_match_hand_computed_values(spark):
    rows = collect_sorted(
        with_z_scores(scored(spark, SERIES)),
        "country",
        "date",
        "day_of_week",
        *COLUMNS.split()
    )
    assert [row[:3] for row in rows] == [
        (country, day(8 + index), 3 + index)
        for country in EXPECTED_FEATURES
        for index in range(4)
    ]
    assert [row[3:] for row in rows] == [
        pytest.approx(row, abs=1e-4)
        for country_rows in EXPECTED_FEATURES.values()
        for row in country_rows
    ]


def test_growth_from_zero_is_null_and_does_not_affect_other_scores(spark):
    scored_df = scored(spark, SERIES | ONSET)
    assert collect_country_column(scored_df, "Onset", "growth_rate") == [None] * 4
    assert collect_country_column(scored_df, "Ramp", "risk_score") == pytest.approx(
        [None, 49.1111, 49.3333, 56], abs=1e-4
    )


def test_infinite_growth_zeroes_growth_term_for_other_countries(spark):
    scored_df = scored(spark, SERIES | ONSET, zero_base="inf")
    assert collect_country_column(scored_df, "Onset", "growth_rate") == [
        None,
        math.inf,
        math.inf,
        math.inf,
    ]
    assert collect_country_column(scored_df, "Onset", "risk_score") == [None] * 4
    assert collect_country_column(scored_df, "Ramp", "risk_score") == pytest.approx(
        [None, 19.1111, 24.3333, 34], abs=1e-4
    )


def test_rejects_unknown_zero_base(spark):
    with pytest.raises(ValueError, match="zero_base"):
        scored(spark, SERIES, zero_base="zero")


def test_risk_weights_and_thresholds_are_configurable(spark):
    level_only_rule = RiskRule(
        growth=0, level=1, acceleration=0, recency=0, low_up_to=65, medium_up_to=75
    )
    assert collect_country_column(
        scored(spark, SERIES, rule=level_only_rule), "Ramp", "risk_label"
    ) == [None, "Low", "Medium", "High"]


@pytest.mark.parametrize(
    ("function", "values", "wanted"),
    [
        (
            DEFAULT_RULE.label,
            [0, 33, 33.01, 66, 66.01, None],
            ["Low", "Low", "Medium", "Medium", "High", None],
        ),
        (
            lambda value: round_half_even(value, 2),
            [0.125, 0.375, -0.125, None],
            [0.12, 0.38, -0.12, None],
        ),
        (lambda value: min_max_scale(value, lit(5.0), lit(5.0)), [5, None], [0, None]),
        (
            lambda value: min_max_scale(value, lit(1.0), lit(math.inf)),
            [1, 9, math.inf],
            [0, 0, None],
        ),
    ],
    ids=["bands", "rounding", "constant scale", "infinite scale"],
)
def test_column_function_edge_cases(spark, function, values, wanted):
    result_df = create_small_dataframe(
        spark, zip(values, strict=True), "value double"
    ).select(function(col("value")))
    assert [row[0] for row in result_df.collect()] == wanted


def test_features_require_exactly_lookback_rows_of_history(spark):
    panel = make_panel(spark, {"A": totals(index * index for index in range(1, 31))})

    def get_latest_features(lookback_rows):
        return collect_sorted(
            with_trend_features(panel.filter(col("date") >= day(30 - lookback_rows)))
        )[-1]

    assert (
        get_latest_features(30)
        == get_latest_features(LOOKBACK_ROWS)
        != get_latest_features(LOOKBACK_ROWS - 1)
    )


def test_snapshot_combines_latest_moving_average_with_last_non_null_score(spark):
    (row,) = latest_snapshot(
        scored(spark, {"Faded": totals([5] * 10 + [0] * 20), "Zero": [0] * 31})
    ).collect()
    assert (row.country, row.ma_7, row.growth_rate, row.score_date) == (
        "Faded",
        0,
        -100,
        day(23),
    )


def test_snapshot_from_digests_matches_snapshot_from_full_features(spark):
    features = with_trend_features(
        make_panel(spark, SERIES | ONSET | {"Faded": totals([5, 9] * 8 + [0] * 70)})
    )
    digests = digest(features, year_month("date"))
    assert collect_sorted(build_snapshot_from_digests(digests)) == collect_sorted(
        latest_snapshot(with_risk(features))
    )


def test_label_counts_exclude_unlabelled_countries(spark):
    counts = collect_sorted(
        compare_weekly_label_counts(scored(spark, SERIES)),
        "risk_label",
        "count_now",
        "count_week_ago",
    )
    assert counts == [("High", 0, 0), ("Low", 0, 0), ("Medium", 3, 0)]


def test_leaderboard_breaks_ties_by_name(spark):
    leaderboard = build_leaderboard(latest_snapshot(scored(spark, SERIES)))
    assert collect_sorted(
        leaderboard, "rank_text", "country", "risk_score", "color", "rising"
    ) == [
        ("01", "Ramp", 56, "#ffb700", True),
        ("02", "Flat", 40, "#ffb700", False),
        ("03", "Revised", 40, "#ffb700", False),
    ]


def test_summary_counts_labels_and_uses_utc_timestamp(spark):
    scored_df = scored(spark, SERIES)
    noon_in_tokyo = dt.datetime(
        2024, 4, 1, 12, tzinfo=dt.timezone(dt.timedelta(hours=9))
    )
    summary = build_risk_summary(
        latest_snapshot(scored_df), spike_alerts(scored_df).count(), noon_in_tokyo
    ).first()
    assert summary[:5] == ("2024-04-01T03:00:00", 3, 0, 3, 0)
    assert [entry.country for entry in summary.top_10_high_risk] == [
        "Ramp",
        "Flat",
        "Revised",
    ]
    assert summary.total_alerts == 0


def test_backfilled_score_matches_point_in_time_run(spark):
    features = with_trend_features(make_panel(spark, SERIES))
    is_as_of_date = col("date") == day(9)
    backfilled_df = (
        backfill_risk_scores(features)
        .filter(is_as_of_date)
        .select("country", "risk_score_then")
    )
    point_in_time_df = (
        with_risk(features.filter(col("date") <= day(9)))
        .filter(is_as_of_date)
        .select("country", "risk_score")
    )
    assert_rows_equal(backfilled_df.toDF(*point_in_time_df.columns), point_in_time_df)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.integers(-(10**12), 10**12), min_size=6, max_size=30),
        min_size=1,
        max_size=4,
    )
)
def test_any_series_drops_eight_warmup_rows_and_has_scores_in_range(spark, counts):
    series = {str(index): values for index, values in enumerate(counts)}
    rows = scored(spark, series).collect()
    assert len(rows) == sum(max(len(values) - 8, 0) for values in counts)
    assert all(row.daily_new_cases >= 0 for row in rows)
    assert all(0 <= row.risk_score <= 100 for row in rows if row.risk_score is not None)
    assert all(
        (row.risk_score is None)
        == (row.risk_label is None)
        == (row.case_acceleration is None)
        for row in rows
    )
