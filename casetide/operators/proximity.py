"""Spatial clustering of points on the globe that are transitively connected within a given radius.

The result is exact but avoids all-pairs comparisons in dense areas. Space is divided into cubic
grid cells small enough that all points in a cell are within the radius of each other. The problem
then reduces to testing whether each pair of nearby cells has any two points within the radius, and
finding the connected components of a cell graph whose size is bounded by the Earth's surface. This
is the grid method of Gan and Tao, "DBSCAN Revisited" (2015).
"""

import itertools
import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    floor,
    greatest,
    lit,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from casetide.functions.geo import cartesian_km, chord_km
from casetide.operators.components import connected_components
from casetide.storage.scratch import materialize

# Points sampled per box for comparisons. A box with more points is subdivided if the sample is inconclusive.
PROBES_PER_BOX = 16

_AXES = ("x", "y", "z")
# Coordinates are integers with 2**40 grid units per cell side; a unit is under a micrometre at a 150 km radius.
_CELL_BITS = 40
_BITS_PER_SPLIT = 2
# The radius in grid units: slightly more than a cell's diagonal and less than two side lengths.
_MAX_GRID_DISTANCE = 1.75 * 2**_CELL_BITS
_NEIGHBOUR_OFFSETS = [
    offset for offset in itertools.product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
]


def with_grid_cell(
    points: DataFrame, radius_km: float, layer: Column | None = None
) -> DataFrame:
    """Add the grid ``point`` and ``cell`` columns, computed from ``lat`` and ``lon``.

    Each ``layer`` value has a separate grid, so points in different layers are never connected.
    """
    if not 0.01 <= radius_km < math.inf:
        raise ValueError(f"The reach must be at least 0.01 km, not {radius_km}")
    units_per_km = _MAX_GRID_DISTANCE / chord_km(radius_km)
    coords_km = cartesian_km(col("lat"), col("lon"))
    grid_coords = (floor(coord * units_per_km) for coord in coords_km)
    grid_points = points.withColumn(
        "point", _grid_position(lit(0) if layer is None else layer, grid_coords)
    )
    return grid_points.withColumn("cell", _coarsen(col("point"), _CELL_BITS))


def cluster_cells(grid_points: DataFrame) -> DataFrame:
    """Return one row per occupied ``cell`` from `with_grid_cell`, with an ``area`` ID shared by connected cells."""
    components = connected_components(find_linked_cells(grid_points)).toDF(
        "cell", "area"
    )
    cells = grid_points.select("cell").distinct().join(components, "cell", "left")
    return cells.withColumn("area", coalesce("area", "cell"))


def find_linked_cells(grid_points: DataFrame) -> DataFrame:
    """Return the cell pairs (``a``, ``b``) from `with_grid_cell` that have two points within the radius.

    Two boxes are linked if any pair of their sampled points (probes) is within the radius. They are
    ruled out if their bounds are too far apart, or if the probes cover all their points and none match.
    Only undecided pairs are subdivided into smaller boxes, and only while their cells are not yet linked.
    """
    points = grid_points.select("point").distinct()
    bits = _CELL_BITS
    boxes = _build_bounding_boxes(points, bits)
    offsets_sql = ", ".join(
        f"named_struct('x', {x}, 'y', {y}, 'z', {z})" for x, y, z in _NEIGHBOUR_OFFSETS
    )
    box_offsets = boxes.select(
        struct("*").alias("a"), explode(expr(f"array({offsets_sql})")).alias("offset")
    )
    neighbour = _grid_position(
        col("a.box.layer"), (col("a.box")[axis] + col("offset")[axis] for axis in _AXES)
    )
    pairs = box_offsets.join(
        boxes.select(struct("*").alias("b")), neighbour == col("b.box")
    )

    edges = None
    while True:
        compared = materialize(_compare_box_pairs(pairs, bits), "box-pairs")
        new_edges = compared.filter("linked").select("a", "b")
        edges = new_edges if edges is None else edges.unionByName(new_edges)
        undecided = (
            compared.filter(~col("linked"))
            .join(new_edges, ["a", "b"], "left_anti")
            .select("box_a", "box_b")
        )
        if undecided.isEmpty():
            return edges
        bits -= _BITS_PER_SPLIT
        children = _build_bounding_boxes(points, bits).select(
            _coarsen(col("box"), _BITS_PER_SPLIT), struct("*")
        )
        pairs = undecided.join(children.toDF("box_a", "a"), "box_a").join(
            children.toDF("box_b", "b"), "box_b"
        )


def _build_bounding_boxes(points: DataFrame, bits: int) -> DataFrame:
    """Compute the point count, bounds and probes of each occupied box with a side of ``2**bits`` grid units.

    Both the bounds aggregation and the probe sampling start map-side, so a dense box does not cause skew.
    """
    bucketed = points.withColumn("box", _coarsen(col("point"), bits))
    bounds = bucketed.groupBy("box").agg(
        count("*").alias("size"),
        _vector(F.min(col("point")[axis]) for axis in _AXES).alias("low"),
        _vector(F.max(col("point")[axis]) for axis in _AXES).alias("high"),
    )
    sample_rank = row_number().over(
        Window.partitionBy("box").orderBy(xxhash64("point"), "point")
    )
    sampled = bucketed.withColumn("turn", sample_rank).filter(
        col("turn") <= PROBES_PER_BOX
    )
    probes = sampled.groupBy("box").agg(collect_list("point").alias("probes"))
    return materialize(bounds.join(probes.hint("merge"), "box"), "boxes")


def _compare_box_pairs(pairs: DataFrame, bits: int) -> DataFrame:
    """Return the box pairs that are ``linked`` or still undecided, with their cells ``a`` and ``b``."""
    a, b = col("a"), col("b")
    gaps = (
        greatest(
            a["low"][axis] - b["high"][axis], b["low"][axis] - a["high"][axis], lit(0)
        )
        for axis in _AXES
    )
    is_linked = exists(
        a["probes"],
        lambda p: exists(
            b["probes"],
            lambda q: _is_within_distance(p[axis] - q[axis] for axis in _AXES),
        ),
    )
    candidates = pairs.filter(_is_within_distance(gaps)).withColumn("linked", is_linked)
    return candidates.filter(
        (greatest(a["size"], b["size"]) > PROBES_PER_BOX) | col("linked")
    ).select(
        _coarsen(a["box"], _CELL_BITS - bits).alias("a"),
        _coarsen(b["box"], _CELL_BITS - bits).alias("b"),
        a["box"].alias("box_a"),
        b["box"].alias("box_b"),
        "linked",
    )


def _vector(coords: Iterable[Column]) -> Column:
    return struct(
        *(coord.alias(axis) for axis, coord in zip(_AXES, coords, strict=True))
    )


def _grid_position(layer: Column, coords: Iterable[Column]) -> Column:
    return struct(
        *(coord.alias(axis) for axis, coord in zip(_AXES, coords, strict=True)),
        layer.alias("layer"),
    )


def _coarsen(position: Column, bits: int) -> Column:
    return _grid_position(
        position["layer"], (shiftright(position[axis], bits) for axis in _AXES)
    )


def _is_within_distance(deltas: Iterable[Column]) -> Column:
    lengths = [delta.cast("double") for delta in deltas]
    return sum(length * length for length in lengths) <= _MAX_GRID_DISTANCE**2
