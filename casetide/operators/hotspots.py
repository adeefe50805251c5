"""Detect, rank, geolocate and cluster hotspots: locations with sustained case growth."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from casetide.functions.geo import is_valid_coordinate
from casetide.functions.numeric import round_for_comparison
from casetide.functions.risk import PAGE_COLORS, label_color
from casetide.keys import COUNTRY_KEYS, LOCATION_KEYS, Keys, date_ordered_window
from casetide.operators.ordering import with_rank
from casetide.operators.proximity import cluster_cells, with_grid_cell
from casetide.operators.sharding import salted_join, with_salt
from casetide.operators.sheet import parse_date_columns, filter_rows_with_country
from casetide.storage.scratch import materialize


@dataclass(frozen=True)
class HotspotRule:
    """Thresholds for hotspot detection.

    A series is a hotspot if, on each of its last ``days`` rows, weekly growth in percent exceeds
    ``least_growth`` and the 7-day average exceeds ``least_level``.
    """

    least_growth: float = 20
    least_level: float = 10
    days: int = 3


DEFAULT_HOTSPOT_RULE = HotspotRule()


def detect_hotspots(
    features: DataFrame,
    rule: HotspotRule = DEFAULT_HOTSPOT_RULE,
    keys: Keys = COUNTRY_KEYS,
) -> DataFrame:
    """Return the latest row of each hotspot, with ``streak_days`` counting its consecutive rows that meet ``rule``."""
    meets_rule = (round_for_comparison(col("growth_rate")) > rule.least_growth) & (
        col("ma_7") > rule.least_level
    )
    last_failing_row = F.max(when(meets_rule, 0).otherwise(col("row")))
    streaks = (
        features.withColumn("row", row_number().over(date_ordered_window(keys)))
        .groupBy(*keys)
        .agg(
            F.max("date").alias("date"),
            *(
                max_by(name, "row").alias(name)
                for name in ("growth_rate", "ma_7", "doubling_time")
            ),
            (F.max("row") - last_failing_row).alias("streak_days"),
        )
    )
    return streaks.filter(col("streak_days") >= rule.days)


def rank_hotspots(
    features: DataFrame,
    rule: HotspotRule = DEFAULT_HOTSPOT_RULE,
    keys: Keys = COUNTRY_KEYS,
) -> DataFrame:
    """Rank all hotspots by descending growth rate."""
    ranked = with_rank(
        detect_hotspots(features, rule, keys),
        [-round_for_comparison(col("growth_rate")), *keys],
    )
    return ranked.select(
        *keys, "rank", "date", "growth_rate", "ma_7", "doubling_time", "streak_days"
    )


def get_country_coordinates(sheet: DataFrame) -> DataFrame:
    """Return each country's coordinates, from its valid row with the most cases on the last day."""
    cases = coalesce(*list(parse_date_columns(sheet))[-1:], lit(0))
    top_rows = (
        _filter_valid_coordinates(sheet)
        .groupBy("country")
        .agg(F.min(struct(-cases, "lat", "lon")).alias("row"))
    )
    return top_rows.select("country", "row.lat", "row.lon")


def get_location_coordinates(sheet: DataFrame) -> DataFrame:
    """Return one valid coordinate pair per location, choosing the southernmost, then the westernmost."""
    deduped = (
        _filter_valid_coordinates(sheet)
        .groupBy(*LOCATION_KEYS)
        .agg(F.min(struct("lat", "lon")).alias("row"))
    )
    return deduped.select(*LOCATION_KEYS, "row.*")


def build_risk_map(snapshot: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Build a map marker for every scored country. Unmatched countries are kept with null coordinates."""
    color = label_color(col("risk_label"), PAGE_COLORS)
    geocoded = snapshot.join(coordinates.hint("merge"), "country", "left")
    return geocoded.select(
        "country",
        "lat",
        "lon",
        "risk_score",
        "risk_label",
        "ma_7",
        color.alias("color"),
    )


def cluster_outbreak_areas(
    hotspots: DataFrame, coordinates: DataFrame, radius_km: float = 150
) -> DataFrame:
    """Cluster hotspots that are transitively connected by distances of at most ``radius_km``, ignoring borders.

    Each cluster is named after its first member, ordered by country and province.
    """
    location = struct(*LOCATION_KEYS).alias("location")
    coordinate_lookup = coordinates.select(location, "lat", "lon").hint("merge")
    geocoded = hotspots.select(location, "ma_7").join(coordinate_lookup, "location")
    grid_points = materialize(with_grid_cell(geocoded, radius_km), "hot-locations")

    cell_stats = grid_points.groupBy("cell").agg(
        F.min("location").alias("first"),
        count("*").alias("size"),
        F.sum("ma_7").alias("level"),
    )
    clustered_cells = materialize(
        cell_stats.join(cluster_cells(grid_points), "cell"), "cell-areas"
    )
    cluster_stats = clustered_cells.groupBy("area").agg(
        F.min("first")["country"].alias("cluster_country"),
        F.min("first")["province"].alias("cluster_province"),
        F.sum("size").alias("cluster_size"),
        F.sum("level").alias("cluster_ma_7"),
    )
    cluster_by_cell = clustered_cells.select("cell", "area").join(cluster_stats, "area")
    members = salted_join(with_salt(grid_points, "location"), cluster_by_cell, ["cell"])
    return members.select(
        "location.*",
        "cluster_country",
        "cluster_province",
        "cluster_size",
        "cluster_ma_7",
    )


def _filter_valid_coordinates(sheet: DataFrame) -> DataFrame:
    return filter_rows_with_country(sheet).filter(
        is_valid_coordinate(col("lat"), col("lon"))
    )
