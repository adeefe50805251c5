"""Mix data sources to target weights by upsampling and downsampling their documents.

`plan_mix` computes a sampling rate for each source, and `resample_documents` samples the documents at
that rate. Any number of sources and heavy skew are supported: sizes use map-side aggregation, and the
plan is never collected to the driver. A null source is treated as a regular source.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    floor,
    isnull,
    least,
    lit,
    map_from_arrays,
    posexplode,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from casetide.llm.rows import document_key, unpack_rows
from casetide.operators.ordering import with_rank
from casetide.operators.sharding import SkewAwareLookup
from casetide.storage.scratch import materialize


def source_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """Sum the document ``size`` (in tokens) per ``source`` as ``source_size``, treating nulls as 0."""
    doc_sizes = docs.select("source", zeroifnull(size).alias("size"))
    return doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))


def with_named_weights(
    sources: DataFrame, weights: Mapping[str, float], default: float = 0.0
) -> DataFrame:
    """Add a ``weight`` column looked up by source name. Unlisted and null sources get ``default``."""
    weight_map = map_from_arrays(
        lit(list(weights)).cast("array<string>"), lit([*map(float, weights.values())])
    )
    return sources.withColumn(
        "weight", coalesce(try_element_at(weight_map, "source"), lit(float(default)))
    )


def with_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add a ``weight`` column by assigning ``weights`` round-robin to sources in code point order, nulls last."""
    ranked_sources = with_rank(sources, [isnull("source"), "source"])
    weight = lit([*map(float, weights)])[((col("rank") - 1) % len(weights)).cast("int")]
    return ranked_sources.withColumn("weight", weight).drop("rank")


def plan_mix(
    sources: DataFrame, total_share: float = 1.0, max_rate: float = 4.0
) -> DataFrame:
    """Add each source's ``target`` size and sampling ``rate``, based on its ``source_size`` and ``weight``.

    A budget of ``total_share`` times the corpus size is allocated by weight. Each target is capped at
    ``max_rate`` times its source's size, and the excess is redistributed until no source exceeds its cap.
    If all sources are capped, the mix is smaller than requested. A source of size 0 has rate 0.
    """
    sources = materialize(sources, "sources")
    size = col("source_size")
    weight = col("weight")
    max_target = size * float(max_rate)
    size_per_weight = 0.0
    while True:
        is_capped = max_target <= weight * size_per_weight
        remaining_budget = F.sum(size) * float(total_share) - F.sum(
            when(is_capped, size).otherwise(0)
        ) * float(max_rate)
        (next_size_per_weight,) = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            break
        size_per_weight = next_size_per_weight
    target = least(max_target, weight * size_per_weight)
    return sources.withColumns(
        {"target": target, "rate": zeroifnull(try_divide(target, size))}
    )


def resample_documents(
    docs: DataFrame,
    plan: DataFrame,
    seed: int = 42,
    copy_column: str | None = None,
    identity: Column | None = None,
) -> DataFrame:
    """Emit each row ``floor(rate)`` times, plus once more with probability equal to the rate's fractional part.

    Sampling uses a hash of ``seed``, ``source`` and the document's ``identity`` (its id and text by default),
    so it is deterministic across reruns, retries and partitionings. Distinct texts are sampled independently
    even if their ids are null or duplicated. Exact duplicate rows get the same hash and are not deduplicated.
    Copies keep their id; ``copy_column`` holds a zero-based copy index. Null, empty and very long texts are
    sampled normally and never truncated. Sources missing from the plan are dropped, and an empty input
    yields an empty result.
    """
    sample_hash = xxhash64(
        lit(seed), document_key() if identity is None else identity, "source"
    )
    # Wrap the join key in a struct to make the join null-safe.
    source_key = struct("source").alias("source_key")
    keyed_rows = docs.select(
        source_key, sample_hash.alias("draw"), struct("*").alias("row")
    )
    rows_with_rate = SkewAwareLookup(
        plan.select(source_key, "rate"), "source_key"
    ).join_to(keyed_rows, "draw")
    n_base_copies = floor("rate")
    has_extra_copy = (
        shiftrightunsigned("draw", 11) / float(1 << 53) < col("rate") - n_base_copies
    )
    copies = array_repeat(
        lit(True), (n_base_copies + has_extra_copy.cast("long")).cast("int")
    )
    exploded_rows = rows_with_rate.select(
        "row", posexplode(copies).alias("copy", "emitted")
    )
    return unpack_rows(
        exploded_rows, {copy_column: col("copy")} if copy_column else None
    )
