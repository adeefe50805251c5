import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casetide.operators.change_points import (
    find_optimal_segmentations,
    segment_by_level,
)
from casetide.plans.trends.queries import trend_change_points
from casetide.session import create_small_dataframe
from tests.builders import day, collect_sorted
from tests.compare import get_expected_pandas


def deviation(values):
    return ((values - values.mean()) ** 2).sum()


def brute_force_change_points(values, min_segment_size, penalty):
    """Return the optimal segment boundaries by evaluating every possible segmentation."""
    costs = {}
    for n_change_points in range(len(values)):
        for change_points in itertools.combinations(
            range(1, len(values)), n_change_points
        ):
            segments = np.split(values, change_points)
            if not change_points or min(map(len, segments)) >= min_segment_size:
                costs[0, *change_points, len(values)] = (
                    sum(map(deviation, segments)) + penalty * n_change_points
                )
    min_cost = min(costs.values())
    return list(
        min(
            (bounds for bounds, cost in costs.items() if cost <= min_cost + 1e-9),
            key=lambda candidate: candidate[::-1],
        )
    )


def unpruned_cuts(values):
    """Return the optimal segment boundaries using dynamic programming without pruning."""
    best = {0: (-5, [0])}
    for end in range(min(7, len(values)), len(values) + 1):
        costs = {
            start: cost + 5 + deviation(values[start:end])
            for start, (cost, _) in best.items()
            if start <= max(end - 7, 0)
        }
        min_cost = min(costs.values())
        best[end] = min_cost, [
            *best[
                min(start for start, cost in costs.items() if cost <= min_cost + 1e-9)
            ][1],
            end,
        ]
    return best[len(values)][1]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 3), min_size=1, max_size=9), min_size=1, max_size=3
    ),
    st.integers(1, 3),
    st.sampled_from([0, 0.5, 1, 2]),
)
def test_segmentation_matches_brute_force_including_ties(
    series, min_segment_size, penalty
):
    arrays = [np.array(values, float) for values in series]
    assert find_optimal_segmentations(arrays, min_segment_size, penalty) == [
        brute_force_change_points(array, min_segment_size, penalty) for array in arrays
    ]


def test_pruning_preserves_change_points_in_long_noisy_series():
    rng = np.random.default_rng(4)
    series = [
        rng.normal(0, stddev, rng.integers(60, 120))
        for stddev in (0.5, 2, 3, 5, 10) * 4
    ]
    assert find_optimal_segmentations(series, 7, 5) == list(map(unpruned_cuts, series))


def test_only_first_consecutive_level_increase_is_breakout(spark):
    levels = {
        "steps": np.repeat([10, 100, 1000, 5, 400], 10),
        "flat": [3] * 40,
        "short": [1] * 6 + [9000] * 7,
    }
    rows = [
        (country, day(offset), float(level))
        for country, values in levels.items()
        for offset, level in enumerate(values)
    ]
    segments = segment_by_level(
        create_small_dataframe(
            spark, rows[::-1], "country string, date date, ma_7 double"
        )
    )
    assert collect_sorted(segments.where("country <> 'short'").drop("log_level")) == [
        ("flat", day(0), day(39), 40, 3, False),
        ("steps", day(0), day(9), 10, 10, False),
        ("steps", day(10), day(19), 10, 100, True),
        ("steps", day(20), day(29), 10, 1000, False),
        ("steps", day(30), day(39), 10, 5, False),
        ("steps", day(40), day(49), 10, 400, True),
    ]
    assert collect_sorted(segments.where("country = 'short'"), "days") == [(13,)]


def test_query_matches_unpruned_search(spark, awkward_data):
    expected = []
    for country, country_pdf in (
        get_expected_pandas(awkward_data, "trend_features")
        .sort_values("date")
        .groupby("country")
    ):
        log_levels = np.log1p(country_pdf["ma_7"].to_numpy())
        dates = country_pdf["date"].tolist()
        for start, end in itertools.pairwise(unpruned_cuts(log_levels)):
            means = map(
                pytest.approx,
                (
                    country_pdf["ma_7"].iloc[start:end].mean(),
                    log_levels[start:end].mean(),
                ),
            )
            expected.append(
                (country, dates[start], dates[end - 1], end - start, *means)
            )
    assert (
        collect_sorted(trend_change_points(spark, awkward_data).drop("is_breakout"))
        == expected
    )
