"""Tests for the space-time scan against a reference that compares all candidate pairs and simulates each day."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pytest import approx

from casetide.operators.scan import ScanSettings, build_cell_panel, scan_cells
from casetide.operators.sheet import LOCATION_COLUMNS, parse_date_columns
from casetide.plans.trends.queries import overdispersed_scan, space_time_scan
from casetide.sources.tables import read_sheet
from tests.builders import day, make_sheet, totals, collect_sorted


def compute_scan_scores(observed, expected):
    ratio = np.divide(
        observed, expected, out=np.ones(np.shape(observed)), where=observed > expected
    )
    return np.where(
        observed > expected, observed * np.log(ratio) - observed + expected, 0
    )


def compute_dispersions(cases):
    """Return each cell's Pearson statistic per degree of freedom over weekly counts, excluding the last two weeks."""
    history = cases[:, :-14][:, ::-1]
    weekly_counts = np.add.reduceat(history, range(0, history.shape[1], 7), axis=1)
    weekly_counts = weekly_counts[:, weekly_counts.any(axis=0)]
    means = (
        np.outer(weekly_counts.sum(axis=1), weekly_counts.sum(axis=0))
        / weekly_counts.sum()
    )
    return (
        ((weekly_counts - means) ** 2 / np.where(means > 0, means, 1)).sum(axis=1)
        / (weekly_counts.shape[1] - 1)
    ).clip(min=1)


def brute_force_scan(rows, overdispersed=False):
    cell_totals = defaultdict(int)
    for _, country, lat, lon, counts in rows:
        if (
            country
            and None not in (lat, lon)
            and abs(lat) <= 90
            and abs(lon) <= 180
            and (lat, lon) != (0, 0)
        ):
            cell_totals[
                math.floor(lat), -180 if lon == 180 else math.floor(lon)
            ] += np.array([n or 0 for n in counts])
    cells = sorted(cell_totals)
    cases = np.diff([cell_totals[cell] for cell in cells]).clip(min=0)
    zones = np.array(
        [
            [
                abs(lat1 - lat2) <= 1 and (lon1 - lon2) % 360 in (0, 1, 359)
                for lat2, lon2 in cells
            ]
            for lat1, lon1 in cells
        ],
        int,
    )
    means = np.outer(cases.sum(axis=1), cases.sum(axis=0)) / cases.sum()
    simulations = np.random.default_rng(1).poisson(
        means[:, -14:], (4000, len(cells), 14)
    )
    zone_dispersions = np.ones(len(cells))
    if overdispersed:
        cell_dispersions = compute_dispersions(cases)[:, None] + 1e-9
        sizes = (means[:, -14:] / (cell_dispersions - 1)).clip(min=1e-12)
        simulations = np.random.default_rng(1).negative_binomial(
            sizes, 1 / cell_dispersions, simulations.shape
        )
        zone_dispersions = (
            zones
            @ (cell_dispersions * cases).sum(axis=1)
            / (zones @ cases.sum(axis=1)).clip(min=1)
        ).clip(min=1)

    candidates, max_null_scores = [], 0
    for days in (7, 14):
        observed, expected = (
            zones @ counts[:, -days:].sum(axis=1) for counts in (cases, means)
        )
        max_null_scores = np.maximum(
            max_null_scores,
            (
                compute_scan_scores(
                    simulations[..., -days:].sum(axis=2) @ zones, expected
                )
                / zone_dispersions
            ).max(axis=1),
        )
        scores = compute_scan_scores(observed, expected) / zone_dispersions
        candidates += zip(
            cells, [days] * len(cells), observed, expected, scores, zones, strict=True
        )
    candidates.sort(
        key=lambda candidate: (-round(candidate[4], 6), candidate[1], candidate[0])
    )
    clusters = [
        candidate
        for index, candidate in enumerate(candidates)
        if candidate[4] > 0
        and not any(candidate[5] @ other[5] for other in candidates[:index])
    ]
    return sorted(
        (
            *cell,
            rank,
            days,
            observed,
            approx(expected),
            approx(score),
            approx(np.mean(max_null_scores >= score), abs=0.06),
        )
        for rank, (cell, days, observed, expected, score, _) in enumerate(
            clusters, start=1
        )
    )


def generate_poisson_cases(excess=0):
    """Generate Poisson counts around the antimeridian, with ``excess`` in two adjacent cells on opposite sides of it."""
    rng, rows = np.random.default_rng(8), []
    for lat in range(10, 22):
        for lon in (176.5, 177.5, 178.5, 179.5, 180, -178.5, -177.5, -176.5):
            means = np.full(40, 20.0)
            means[-7:] += excess * (lat == 15 and lon in (179.5, 180))
            rows.append(
                (None, "A", lat + 0.5, lon, totals(rng.poisson(means).tolist()))
            )
    return rows


def run_scan(spark, rows, today=40):
    return collect_sorted(
        scan_cells(build_cell_panel(make_sheet(spark, rows)), day(today))
    )


def test_scan_finds_no_significant_cluster_in_noise_and_is_deterministic(
    spark, configure
):
    clusters = run_scan(spark, generate_poisson_cases())
    assert (
        clusters == brute_force_scan(generate_poisson_cases())
        and min(row[-1] for row in clusters) > 0.05
    )
    configure({"spark.sql.shuffle.partitions": "3"})
    assert run_scan(spark, generate_poisson_cases()[::-1]) == clusters


def test_injected_cluster_across_antimeridian_ranks_first(spark):
    clusters = run_scan(spark, generate_poisson_cases(excess=30))
    assert clusters == brute_force_scan(generate_poisson_cases(excess=30))
    ((lat, lon, _, days, *_, p_value),) = (row for row in clusters if row[2] == 1)
    assert abs(lat - 15) <= 1 and lon in (179, -180) and (days, p_value) == (7, 0.001)


def test_scan_ignores_data_after_as_of_date(spark):
    assert run_scan(
        spark, generate_poisson_cases(excess=30), today=30
    ) == brute_force_scan(
        [(*row[:4], row[4][:31]) for row in generate_poisson_cases(30)]
    )


def test_zones_proportional_to_global_trend_have_no_excess(spark):
    assert (
        run_scan(
            spark,
            [
                (None, "A", 5.0 * n, 1.0, totals([7 * n] * 37 + [11 * n] * 3))
                for n in (1, 3, 7, 13)
            ],
        )
        == []
    )


def test_only_overdispersed_scan_distinguishes_outbreak_from_batched_reporting(spark):
    batched_rows = [
        (*row[:4], [25 * count for count in row[4]]) for row in generate_poisson_cases()
    ]
    rows = [*batched_rows, (None, "B", -40.5, 20.5, totals([20] * 33 + [50] * 7))]
    assert sum(row[-1] <= 0.05 for row in run_scan(spark, rows)) > 2

    clusters_df = scan_cells(
        build_cell_panel(make_sheet(spark, rows)),
        day(40),
        ScanSettings(overdispersed=True),
    )
    assert collect_sorted(clusters_df.drop("dispersion")) == brute_force_scan(
        rows, overdispersed=True
    )
    assert collect_sorted(
        clusters_df.filter("p_value <= 0.05"), "cell_lat", "rank", "dispersion"
    ) == [(-41, 1, 1)]
    assert all(
        10 < dispersion < 50
        for (dispersion,) in collect_sorted(
            clusters_df.filter("rank > 1"), "dispersion"
        )
    )


@pytest.mark.parametrize("today", [12, 20])
def test_falls_back_to_poisson_without_two_weeks_of_history(spark, today):
    clusters_df = scan_cells(
        build_cell_panel(make_sheet(spark, generate_poisson_cases())),
        day(today),
        ScanSettings(overdispersed=True),
    )
    assert (
        collect_sorted(clusters_df)
        == [(*row, 1) for row in run_scan(spark, generate_poisson_cases(), today)]
        != []
    )


def test_periods_must_be_ascending():
    with pytest.raises(ValueError, match="rising"):
        ScanSettings(periods=(14, 7))


@pytest.mark.parametrize(
    ("query", "overdispersed"), [(space_time_scan, False), (overdispersed_scan, True)]
)
def test_query_equals_brute_force(spark, medium_data, query, overdispersed):
    sheet_df = read_sheet(spark, medium_data)
    rows = [
        (*row[:4], row[4:])
        for row in sheet_df.select(
            *LOCATION_COLUMNS, *parse_date_columns(sheet_df)
        ).collect()
    ]
    assert collect_sorted(
        query(spark, medium_data).drop("dispersion")
    ) == brute_force_scan(rows, overdispersed)
