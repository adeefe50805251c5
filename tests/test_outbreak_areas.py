"""Tests for outbreak area clustering against a brute-force pairwise distance reference."""

import numpy as np
import pytest

from casetide.operators.hotspots import cluster_outbreak_areas
from casetide.session import create_small_dataframe
from tests.builders import collect_sorted

DEGREES_PER_KM = 180 / (np.pi * 6371)


def brute_force_area_labels(points: np.ndarray, reach_km: float) -> np.ndarray:
    lat, lon = np.radians(points.T)
    hav_lat, hav_lon = (
        np.sin((angle[:, None] - angle) / 2) ** 2 for angle in (lat, lon)
    )
    haversine = hav_lat + np.outer(np.cos(lat), np.cos(lat)) * hav_lon
    adjacency = 2 * 6371 * np.arcsin(np.sqrt(haversine.clip(max=1))) <= reach_km
    labels = np.arange(len(points))
    while not np.array_equal(
        labels, next_labels := np.where(adjacency, labels, len(points)).min(axis=1)
    ):
        labels = next_labels
    return labels


def assert_areas_match_all_pairs(
    spark, points: np.ndarray, reach_km: float = 150
) -> np.ndarray:
    rows = [
        ("A", f"{index:05d}", 1.0, lat, lon)
        for index, (lat, lon) in enumerate(points.tolist())
    ]
    locations_df = create_small_dataframe(
        spark,
        rows,
        "country string, province string, ma_7 double, lat double, lon double",
    )
    actual = collect_sorted(
        cluster_outbreak_areas(locations_df, locations_df, reach_km),
        "province",
        "cluster_province",
        "cluster_size",
    )
    labels = brute_force_area_labels(points, reach_km)
    assert [(int(name), size) for _, name, size in actual] == list(
        zip(labels, np.bincount(labels)[labels], strict=True)
    )
    return labels


def test_clusters_span_antimeridian_and_pole(spark):
    lon_offsets = np.arange(120) * 149.9 * DEGREES_PER_KM
    equator_points = np.column_stack(
        [np.zeros(120), (100 + lon_offsets + 180) % 360 - 180]
    )
    edge_case_points = [
        (89.5, 0),
        (89.5, 180),
        (-40, 0),
        (-40 + 150.001 * DEGREES_PER_KM, 0),
    ]
    labels = assert_areas_match_all_pairs(
        spark, np.vstack([equator_points, edge_case_points])
    )
    assert sorted(set(labels)) == [0, 120, 122, 123]


def test_dense_clusters_just_beyond_radius_merge_only_via_bridge_pair(spark):
    rng = np.random.default_rng(5)

    def make_dense_cluster(north_km: float, lon: float) -> np.ndarray:
        return (rng.uniform(0, 8, (300, 2)) + (north_km, 0)) * DEGREES_PER_KM + (
            20,
            lon,
        )

    bridge = np.array([(8.1, 4), (158.05, 4)]) * DEGREES_PER_KM + (20, 60)
    duplicate_points = np.tile((-5.0, -5.0), (400, 1))
    points = np.vstack(
        [
            make_dense_cluster(0, 30),
            make_dense_cluster(158.2, 30),
            make_dense_cluster(0, 60),
            make_dense_cluster(158.2, 60),
            bridge,
            duplicate_points,
        ]
    )
    assert sorted(set(assert_areas_match_all_pairs(spark, points))) == [
        0,
        300,
        600,
        1202,
    ]


def test_clusters_random_points_with_custom_radius(spark):
    points = np.random.default_rng(8).uniform((40, -8), (52, 8), (1000, 2))
    assert 50 < len(set(assert_areas_match_all_pairs(spark, points, reach_km=40))) < 500


def test_rejects_zero_radius(spark):
    with pytest.raises(ValueError, match="reach"):
        assert_areas_match_all_pairs(spark, np.ones((1, 2)), reach_km=0)
