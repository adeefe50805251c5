"""Entity resolution for country names: map spelling variants to a canonical name.

Names that differ only in case or whitespace always match. A single edit can denote a different country, as in
Iran and Iraq or Gambia and Zambia, so names at edit distance 1 match only if their coordinates are also close.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    left,
    length,
    lit,
    right,
    sequence,
    sha2,
    shiftright,
    struct,
    translate,
    upper,
)

from casetide.functions.geo import is_valid_coordinate
from casetide.operators.components import connected_components
from casetide.operators.proximity import find_linked_cells, with_grid_cell
from casetide.operators.sharding import SkewAwareLookup
from casetide.operators.sheet import parse_date_columns, filter_rows_with_country
from casetide.storage.scratch import materialize

_WHITESPACE_CHARS = " \t\N{NO-BREAK SPACE}"


def normalize_name(name: Column | str) -> Column:
    """Remove whitespace from a name and convert it to upper case."""
    return upper(translate(name, _WHITESPACE_CHARS, ""))


def build_alias_table(sheet_df: DataFrame, max_distance_km: float = 150) -> DataFrame:
    """Map each ``country`` in the sheet to its ``canonical_country`` and that country's number of ``spellings``.

    Two names match if they are equal after `normalize_name`, or if the normalized names are one edit apart
    and have coordinates within ``max_distance_km`` of each other. Each connected component of matches uses
    its most frequent name as the canonical one, with ties broken by sort order. ``confirmed`` and
    ``merged_confirmed`` are the latest case counts of the name and of its component.
    """
    valid_df = filter_rows_with_country(sheet_df)
    latest_confirmed = coalesce(*list(parse_date_columns(sheet_df))[-1:], lit(0)).cast(
        "bigint"
    )
    names_df = valid_df.groupBy("country").agg(
        count("*").alias("rows"), F.sum(latest_confirmed).alias("confirmed")
    )
    geocoded_df = valid_df.filter(is_valid_coordinate(col("lat"), col("lon")))
    coordinates_df = materialize(
        geocoded_df.select(
            normalize_name("country").alias("form"), "lat", "lon"
        ).distinct(),
        "positions",
    )

    component_lookup = SkewAwareLookup(
        connected_components(_link_similar_names(coordinates_df, max_distance_km)).toDF(
            "form", "group"
        ),
        "form",
    )
    members_df = component_lookup.join_to(
        names_df.withColumn("form", normalize_name("country")), "country", "left"
    )
    members_df = materialize(
        members_df.withColumn("group", coalesce("group", "form")), "names"
    )
    canonical_df = members_df.groupBy("group").agg(
        F.min(struct(-col("rows"), "country"))["country"].alias("canonical_country"),
        count("*").alias("spellings"),
        F.sum("confirmed").alias("merged_confirmed"),
    )
    aliases_df = SkewAwareLookup(canonical_df, "group").join_to(members_df, "country")
    return aliases_df.select(
        "country", "canonical_country", "spellings", "confirmed", "merged_confirmed"
    )


def with_canonical_names(df: DataFrame, aliases_df: DataFrame) -> DataFrame:
    """Replace ``country`` in any table with its canonical name from `build_alias_table`. Unmatched names are kept."""
    renames_df = aliases_df.filter(col("country") != col("canonical_country")).select(
        "country", "canonical_country"
    )
    joined_df = SkewAwareLookup(renames_df, "country").join_to_few(
        df, struct(*df.columns), "left"
    )
    return joined_df.withColumn(
        "country", coalesce("canonical_country", "country")
    ).select(*df.columns)


def _link_similar_names(coordinates_df: DataFrame, max_distance_km: float) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs of similar, nearby names.

    Names that share a blocking key are all one edit apart, so only geographic distance remains to be checked.
    Each block gets its own layer in the `casetide.operators.proximity` grid, which avoids pairwise name
    comparisons and an all-pairs comparison of coordinates.
    """
    block_lookup = SkewAwareLookup(
        _build_blocking_keys(coordinates_df.select("form").distinct()), "form"
    )
    points_df = block_lookup.join_to(coordinates_df, struct("lat", "lon"))
    gridded_df = materialize(
        with_grid_cell(points_df, max_distance_km, layer=col("block")), "name-positions"
    )
    cell_names_df = gridded_df.select("cell", "form").distinct()
    cell_names_df = cell_names_df.withColumn(
        "first", F.min("form").over(Window.partitionBy("cell"))
    )
    representatives_df = cell_names_df.select("cell", "first").distinct().hint("merge")
    cell_pairs_df = find_linked_cells(gridded_df).toDF("cell_a", "cell_b")
    cross_cell_edges_df = cell_pairs_df.join(
        representatives_df.toDF("cell_a", "a"), "cell_a"
    ).join(representatives_df.toDF("cell_b", "b"), "cell_b")
    edges_df = cross_cell_edges_df.select("a", "b").union(
        cell_names_df.select("first", "form")
    )
    return edges_df.filter(col("a") != col("b"))


def _build_blocking_keys(names_df: DataFrame) -> DataFrame:
    """Return each normalized name (``form``) with every blocking key (``block``) it shares with another name.

    A key is the hash of a prefix and a suffix, and matches names with at most one code point between the
    two. Block size is therefore bounded by the size of the alphabet.
    """
    name = col("form")
    name_length = length("form")
    splits_df = names_df.withColumn("cut", explode(sequence(lit(0), 2 * name_length)))
    prefix_length = shiftright("cut", 1)
    gap_length = col("cut") % 2
    blocking_key = sha2(
        concat_ws(
            " ",
            left(name, prefix_length),
            right(name, name_length - prefix_length - gap_length),
        ),
        256,
    )
    blocks_df = splits_df.select("form", blocking_key.alias("block"))
    block_sizes_df = blocks_df.withColumn(
        "forms", count("*").over(Window.partitionBy("block"))
    )
    return block_sizes_df.filter(col("forms") > 1).drop("forms")
