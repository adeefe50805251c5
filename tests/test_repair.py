import itertools
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from casetide.operators.features import with_daily_cases
from casetide.operators.repair import (
    fit_isotonic_regression,
    repair_panel,
    with_repaired_totals,
)
from tests.builders import make_panel, collect_sorted


def brute_force_isotonic_fit(values):
    """Return the least-squares non-decreasing fit. The optimum consists of segment means, so try every segmentation."""
    fits = []
    for split_mask in itertools.product((False, True), repeat=len(values) - 1):
        bounds = itertools.pairwise(
            [0, *itertools.compress(range(1, len(values)), split_mask), len(values)]
        )
        fits.append(
            [
                Fraction(sum(values[start:end]), end - start)
                for start, end in bounds
                for _ in range(start, end)
            ]
        )
    monotonic_fits = (fit for fit in fits if fit == sorted(fit))
    return min(
        monotonic_fits,
        key=lambda fit: sum((a - b) ** 2 for a, b in zip(fit, values, strict=True)),
    )


@given(
    st.lists(st.integers(-3, 6) | st.integers(2**62, 2**62 + 3), min_size=1, max_size=8)
)
def test_isotonic_regression_finds_least_squares_optimum(values):
    assert fit_isotonic_regression(values) == list(
        map(float, brute_force_isotonic_fit(values))
    )


def test_downward_revision_is_averaged_over_non_monotonic_days(spark):
    repaired_df = with_repaired_totals(
        make_panel(spark, {"A": [0, 10, 30, 14, 16, 25], "B": [1, 1, 5], "C": [-4]})
    )
    assert [row[2:] for row in collect_sorted(repaired_df)] == [
        *[
            (0, 0, None),
            (10, 10, 10),
            (30, 20, 10),
            (14, 20, 0),
            (16, 20, 0),
            (25, 25, 5),
        ],
        *[(1, 1, None), (1, 1, 0), (5, 5, 4)],
        (-4, -4, None),
    ]


def test_daily_counts_sum_to_cumulative_total_only_after_repair(spark):
    panel_df = make_panel(spark, {"A": [0, 50, 0, 60, 61, 40, 70]})
    for df, expected_total in ((panel_df, 141), (repair_panel(panel_df), 70)):
        assert with_daily_cases(df).groupBy().sum("daily_new_cases").first()[
            0
        ] == pytest.approx(expected_total)
