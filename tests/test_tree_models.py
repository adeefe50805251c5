"""Tests for tree ensembles and k-means. Small ensembles are used because the full ones take minutes to fit."""

import dataclasses

import numpy as np
import pandas as pd
import pytest
from casetide.models.shapes import with_cluster
from casetide.plans.regression import queries
from casetide.plans.trends.queries import trend_shape_clusters
from casetide.session import create_small_dataframe
from casetide.storage.table import Table
from tests.builders import day, totals, collect_sorted
from tests.compare import get_expected_pandas


def test_trend_shapes_are_assigned_to_nearest_centroid(spark, medium_data, tmp_path):
    sparklines = get_expected_pandas(medium_data, "trend_sparkline")
    shapes = sparklines.pivot(
        index="country", columns="position", values="height_pct"
    ).dropna()
    actual = (
        trend_shape_clusters(spark, medium_data, str(tmp_path))
        .toPandas()
        .set_index("country")
        .sort_index()
    )
    assert list(actual.index) == list(shapes.index) and set(actual["cluster"]) == set(
        range(6)
    )
    assert (
        actual["cluster_size"] == actual.groupby("cluster")["cluster"].transform("size")
    ).all()
    distances = np.linalg.norm(
        shapes.to_numpy()[:, None]
        - shapes.groupby(actual["cluster"]).mean().to_numpy(),
        axis=2,
    )
    np.testing.assert_allclose(
        actual["distance"],
        distances[np.arange(len(actual)), actual["cluster"]],
        atol=1e-9,
    )
    assert np.mean(distances.argmin(axis=1) == actual["cluster"]) >= 0.95
    stored_centroids = [
        shape for _, _, shape in collect_sorted(Table(spark, str(tmp_path)).read())
    ]
    np.testing.assert_allclose(
        stored_centroids, shapes.groupby(actual["cluster"]).mean()
    )


@pytest.mark.parametrize("kinds", [1, 3])
def test_one_cluster_per_distinct_shape_when_fewer_than_k(spark, kinds):
    rows = [(str(index), [100.0, 10.0 * (index % kinds)]) for index in range(30)]
    clustered_df = with_cluster(
        create_small_dataframe(spark, rows, "country string, shape array<double>")
    )
    assert sorted(
        row[0] for row in clustered_df.select("cluster", "shape").distinct().collect()
    ) == list(range(kinds))
