"""Queries for trend analysis and hotspot detection on the wide sheet."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from casetide.keys import LOCATION_KEYS
from casetide.models import shapes
from casetide.operators import change_points, hotspots, scan, trends
from casetide.operators.sheet import parse_date_columns
from casetide.plans.inputs import (
    load_sheet_features,
    load_sheet_scores,
    load_sheet_snapshot,
)
from casetide.sources.tables import read_sheet
from casetide.storage.scratch import materialize, new_unique_dir
from casetide.storage.table import Table


def trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts, moving averages, growth, acceleration, doubling time, lags and day of week."""
    return load_sheet_features(spark, data_dir)


def trend_sparkline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's last 30 moving averages as a percentage of their peak."""
    return trends.build_sparklines(load_sheet_features(spark, data_dir))


def trend_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each country's 7-day average into constant-level segments and flag the breakouts."""
    return change_points.segment_by_level(load_sheet_features(spark, data_dir))


def weekday_reporting_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each country's counts by day of week."""
    return trends.compute_weekday_profile(load_sheet_features(spark, data_dir))


def world_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate worldwide cases by day, with the number of countries at each risk level and on alert."""
    return trends.compute_world_totals(load_sheet_scores(spark, data_dir))


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the risk inputs and score, to show how outliers affect scaling."""
    return trends.compute_quantiles(load_sheet_scores(spark, data_dir))


def trend_shape_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster countries by their trend shape over the last 30 days, and write the centroids to ``output``, if given."""
    clustered = shapes.with_cluster(
        materialize(
            shapes.build_trend_shapes(load_sheet_features(spark, data_dir)), "shapes"
        )
    )
    centroid_table = Table(spark, output or new_unique_dir(spark, "mean-shapes"))
    centroid_table.replace(shapes.mean_shapes(clustered))
    return shapes.compute_centroid_distances(clustered, centroid_table.read())


def growth_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countries with sustained growth at a meaningful case level, ranked by growth."""
    return hotspots.rank_hotspots(load_sheet_features(spark, data_dir))


def hotspot_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a map marker for every scored country, with its label, colour and case level."""
    coordinates = hotspots.get_country_coordinates(read_sheet(spark, data_dir))
    return hotspots.build_risk_map(load_sheet_snapshot(spark, data_dir), coordinates)


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster fast-growing locations into outbreak areas by transitively linking those at most 150 km apart."""
    hotspot_locations = hotspots.detect_hotspots(
        load_sheet_features(spark, data_dir, LOCATION_KEYS), keys=LOCATION_KEYS
    )
    return hotspots.cluster_outbreak_areas(
        hotspot_locations,
        hotspots.get_location_coordinates(read_sheet(spark, data_dir)),
    )


def space_time_scan(
    spark: SparkSession, data_dir: str, today: dt.date | None = None
) -> DataFrame:
    """Find areas whose cases in the last 7 or 14 days exceed their historical baseline, and test each for significance.

    The time windows end on ``today``, which defaults to the sheet's last date.
    """
    return _scan_sheet(read_sheet(spark, data_dir), today, scan.DEFAULT_SCAN_SETTINGS)


def overdispersed_scan(
    spark: SparkSession, data_dir: str, today: dt.date | None = None
) -> DataFrame:
    """Run the space-time scan, adjusting each area's excess cases for its historical overdispersion."""
    return _scan_sheet(
        read_sheet(spark, data_dir), today, scan.ScanSettings(overdispersed=True)
    )


def _scan_sheet(
    sheet: DataFrame, today: dt.date | None, settings: scan.ScanSettings
) -> DataFrame:
    today = today or max(parse_date_columns(sheet).values(), default=dt.date.min)
    return scan.scan_cells(scan.build_cell_panel(sheet), today, settings)
