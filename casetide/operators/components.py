"""Distributed connected components for graphs that do not fit on one machine."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from casetide.operators.sharding import SkewAwareLookup
from casetide.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in ``edges`` (``a``, ``b``) to a representative node of its ``component``.

    Implements randomised contraction (Boegeholz, Brand and Todor, 2020). Each iteration merges every
    node into the member of its neighbourhood with the lowest hash, using a new seed. The graph shrinks
    by a constant fraction each time, so even a long chain takes logarithmically many iterations.
    Neighbourhoods are only ever aggregated to a minimum, so nodes may have any degree.
    """
    mappings = []
    for iteration in itertools.count():
        normalized = edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges = materialize(normalized.distinct(), "links")
        if edges.isEmpty():
            break
        a, b = (
            struct(
                xxhash64(lit(iteration), name).alias("draw"), col(name).alias("node")
            )
            for name in "ab"
        )
        endpoints = edges.select(
            explode(array("a", "b")).alias("node"), least(a, b).alias("first")
        )
        mapping = SkewAwareLookup(
            endpoints.groupBy("node").agg(F.min("first")["node"].alias("into")), "node"
        )
        a_mapped = mapping.join_to(edges.toDF("node", "b"), "b").select(
            col("into").alias("a"), "b", "node"
        )
        mapped = mapping.join_to(a_mapped.toDF("a", "node", "spread"), "spread").select(
            "a", col("into").alias("b")
        )
        edges = mapped.filter(col("a") != col("b"))
        mappings.append(mapping)

    members = (mappings[0].table if mappings else edges).toDF("member", "node")
    for mapping in mappings[1:]:
        members = mapping.join_to(members, "member", "left").select(
            "member", coalesce("into", "node").alias("node")
        )
    return members.toDF("node", "component")
