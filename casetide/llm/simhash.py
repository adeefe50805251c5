"""Near-duplicate detection using SimHash and deletion-variant signatures.

If two fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, at least one segment
differs in at most one bit. Each fingerprint therefore gets one signature per bit: the segment containing that
bit, with the bit masked out. Every near-duplicate pair shares a signature, so a self-join on signature yields
candidates, which are then verified. For ``k = 4`` the segments are 21 bits wide, whereas exact matching on five
segments would use 13 bits and produce about twenty times as many candidates.

The join is a shuffle and sort by signature whose merge step emits a spanning forest instead of all pairs.
Fingerprints are deduplicated first, and hot signatures are split into tiles that go to different tasks.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from casetide.llm.arrays import mark_run_starts, limit_arrow_batch_size
from casetide.llm.rows import DOCUMENT_KEY_TYPE, document_key, pack_rows, unpack_rows
from casetide.llm.text import utf8_bytes
from casetide.operators.components import connected_components
from casetide.operators.sharding import SkewAwareLookup
from casetide.storage.scratch import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42

_SHINGLES_PER_BATCH = 60_000
_ROWS_AT_ONCE = 200_000


def simhash(text: bytes, shingle_words: int = 4) -> int:
    """Compute a text's SimHash: the bits set in more than half of its XXH64 shingle hashes, including repeats.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text shorter than one shingle is treated
    as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8),
            bitorder="little",
        )
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"), "little"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` of each row.

    Two documents are connected if their `simhash` values differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component.

    Null and empty texts have fingerprint 0 and are matched like any other text. Long texts are not
    truncated. Every row is returned, including duplicates, and rows with the same id are each grouped
    by their own text. Rows with a null id are included, and a group containing only such rows has a null
    ``component_id``. Empty input produces empty output.
    """
    groups = _assign_groups(docs, shingle_words, max_distance)
    return groups.select(
        "document.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with the smallest id, from each of the `near_duplicate_groups`.

    Only the keys of dropped rows are joined to the texts. Exact duplicates share a key, so the anti join
    removes all copies of a group's representative row, and one copy is then restored.
    """
    key_counts = (
        _assign_groups(docs, shingle_words, max_distance)
        .groupBy("document", "first")
        .count()
    )
    is_first = col("document") == col("first")
    is_duplicated = col("count") > 1
    drop_keys = SkewAwareLookup(
        key_counts.filter(~is_first | is_duplicated).select(
            "document", is_first.alias("returns")
        ),
        "document",
    )
    deduped = drop_keys.join_to_few(pack_rows(docs), how="left_anti")
    restore_keys = SkewAwareLookup(drop_keys.table.filter("returns"), "document")
    if restore_keys.n_rows:
        deduped = deduped.unionByName(
            restore_keys.join_to_few(pack_rows(docs), how="left_semi").dropDuplicates(
                ["document"]
            )
        )
    return unpack_rows(deduped)


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, block_rows: int = 32_768
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values within Hamming distance or connected by it.

    The edges give the same connected components as the full set of pairs within ``max_distance``.
    A signature with more than ``block_rows`` fingerprints is split into blocks, and each pair of blocks
    is compared in its own tile. This bounds task memory without changing the components.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS // 2:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS // 2 - 1}")
    n_segments = max_distance // 2 + 1
    segments = [
        range(low, high)
        for low, high in pairwise(
            FINGERPRINT_BITS * n // n_segments for n in range(n_segments + 1)
        )
    ]
    segmented = fingerprints.select(
        "fingerprint", inline(array(*map(_segment_masks, segments)))
    )
    segmented = segmented.withColumn(
        "value", col("fingerprint").bitwiseAND(col("segment"))
    )
    variant = explode("variants").alias("variant")
    signature = xxhash64("variant", col("value").bitwiseAND(col("variant"))).alias(
        "signature"
    )

    # Each signature covers two segment values, so counting the values finds hot signatures with 1/20 of the rows.
    hot_values = (
        segmented.groupBy("segment", "value")
        .count()
        .filter(2 * col("count") > block_rows)
    )
    variants_by_segment = map_from_entries(array(*map(_segment_masks, segments)))
    hot_variants = hot_values.withColumn(
        "variants", variants_by_segment[col("segment")]
    ).select("value", "count", variant)
    required_blocks = ceil(2 * F.max("count") / block_rows).alias("blocks")
    block_counts = SkewAwareLookup(
        hot_variants.groupBy(signature).agg(required_blocks), "signature"
    )

    signatures = segmented.select("fingerprint", "value", variant).select(
        "fingerprint", signature
    )
    n_blocks = coalesce("blocks", lit(1))
    own_block = pmod(xxhash64("fingerprint"), n_blocks)
    other_block = explode(sequence(lit(0), n_blocks - 1))
    replicated = block_counts.join_to(signatures, "fingerprint", "left").withColumn(
        "other", other_block
    )
    tile = xxhash64(
        "signature", least(own_block, "other"), greatest(own_block, "other")
    ).alias("tile")
    tiles = (
        replicated.select(tile, "fingerprint")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiles.mapInArrow(
        lambda batches: _find_spanning_edges(batches, max_distance),
        "a bigint, b bigint",
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``document`` key, its ``fingerprint`` and the key of its group's representative (``first``)."""

    def fingerprint_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = np.fromiter(
                (simhash(text.as_py(), shingle_words) for text in batch["text"]),
                np.uint64,
            )
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "fingerprint": fingerprints.view(np.int64),
                }
            )

    texts = docs.select(document_key(), utf8_bytes("text").alias("text"))
    schema = f"document {DOCUMENT_KEY_TYPE}, fingerprint bigint"
    with limit_arrow_batch_size(docs.sparkSession):
        fingerprinted = materialize(
            texts.mapInArrow(fingerprint_texts, schema), "prints"
        )
    sort_key = struct(isnull("document.doc_id").alias("lacks_id"), "document")
    distinct_fingerprints = fingerprinted.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), count("*").alias("n_rows")
    )
    distinct_fingerprints = materialize(distinct_fingerprints, "distinct-prints")

    components = connected_components(
        link_similar_fingerprints(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "component")
    duplicates = distinct_fingerprints.join(components, "fingerprint", "left").filter(
        isnotnull("component") | (col("n_rows") > 1)
    )
    duplicates = materialize(
        duplicates.withColumn("component", coalesce("component", "fingerprint")),
        "shared-prints",
    )
    representatives = SkewAwareLookup(
        duplicates.groupBy("component").agg(F.min("first")["document"].alias("first")),
        "component",
    )
    members = representatives.join_to(
        duplicates.select("fingerprint", "component"), "fingerprint"
    ).drop("component")
    grouped = SkewAwareLookup(members, "fingerprint").join_to(
        fingerprinted, "document", "left"
    )
    return grouped.withColumn("first", coalesce("first", "document"))


def _segment_masks(bits: range) -> Column:
    """Return a struct of the ``segment`` bit mask and its ``variants``, each with one bit cleared."""
    variants = lit(
        [_bit_mask(other for other in bits if other != bit) for bit in bits]
    ).cast("array<long>")
    return struct(
        lit(_bit_mask(bits)).cast("long").alias("segment"), variants.alias("variants")
    )


def _bit_mask(bits: Iterable[int]) -> int:
    """Return the signed long with the given bits set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def _find_spanning_edges(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs within each tile and emit an edge from each fingerprint to its union-find root.

    A near-duplicate pair matches exactly in at least one of ``max_distance + 1`` interleaved bit bands. Comparing
    only those pairs keeps the cost low when billions of documents produce thousands of fingerprints per signature.
    """
    band_masks = [
        _bit_mask(range(offset, FINGERPRINT_BITS, max_distance + 1))
        for offset in range(max_distance + 1)
    ]
    for tiles, fingerprints in _iter_shared_tiles(batches):
        distinct, nodes = np.unique(fingerprints, return_inverse=True)
        parents = np.arange(len(distinct))
        for band_mask in band_masks:
            # Tile ids are hashes, so a key collision here only adds an extra candidate.
            keys = tiles ^ (fingerprints & band_mask)
            order = np.argsort(keys)
            keys, ordered = keys[order], fingerprints[order]
            has_next = np.append(keys[1:] == keys[:-1], False)
            left, gap = np.flatnonzero(has_next), 1
            while len(left):
                matches = left[
                    np.bitwise_count(
                        (ordered[left] ^ ordered[left + gap]).view(np.uint64)
                    )
                    <= max_distance
                ]
                _union_pairs(
                    parents, nodes[order[matches]], nodes[order[matches + gap]]
                )
                left, gap = left[has_next[left + gap]], gap + 1
        roots = distinct[_find_roots(parents, np.arange(len(distinct)))]
        yield pa.record_batch(
            {"a": roots[roots != distinct], "b": distinct[roots != distinct]}
        )


def _iter_shared_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield tile ids and fingerprints from sorted batches in chunks of complete tiles, skipping single-row tiles."""

    def drop_singleton_tiles(rows: np.ndarray) -> np.ndarray:
        is_tile_start = mark_run_starts(rows[0])
        return rows[:, ~(is_tile_start & np.roll(is_tile_start, -1))]

    pending = [np.empty((2, 0), np.int64)]
    for batch in batches:
        pending.append(np.stack([column.to_numpy() for column in batch.columns]))
        if sum(rows.shape[1] for rows in pending) >= _ROWS_AT_ONCE:
            rows = np.hstack(pending)
            last_tile_start = np.searchsorted(rows[0], rows[0, -1])
            yield drop_singleton_tiles(rows[:, :last_tile_start])
            pending = [rows[:, last_tile_start:]]
    yield drop_singleton_tiles(np.hstack(pending))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the union-find root of each node, applying path halving to ``parents`` in place."""
    while not np.array_equal(parent_nodes := parents[nodes], nodes):
        parents[nodes] = parents[parent_nodes]
        nodes = parents[nodes]
    return nodes


def _union_pairs(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the union-find sets of each pair of nodes, updating ``parents`` in place."""
    while len(a):
        a = _find_roots(parents, a)
        b = _find_roots(parents, b)
        a, b = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
        np.minimum.at(parents, b, a)
