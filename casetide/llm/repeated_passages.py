"""Cross-document exact substring deduplication using a distributed suffix array.

1. Select splitters from a sorted sample of suffix prefixes.
2. Range-partition the suffixes by these splitters into buckets of roughly equal size. A hot prefix,
   such as a passage that occurs in a third of all documents, is split across as many buckets as it fills.
3. Sort each bucket with multikey quicksort, so that identical passages are adjacent.
4. Compare the runs at the ends of each bucket to find matches across bucket boundaries.

See `casetide.llm.suffix_buckets` for how adjacent suffixes share bytes during the shuffle.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, shiftleft, struct

from casetide.llm.rows import unpack_rows
from casetide.llm.suffix_buckets import (
    BLOCK_SCHEMA,
    MATCH_SCHEMA,
    RecordLayout,
    deal,
    sample_keys,
    search,
)
from casetide.llm.text import utf8_bytes
from casetide.operators.ordering import with_rank
from casetide.operators.sharding import SkewAwareLookup
from casetide.session import configured, get_shuffle_partitions
from casetide.storage.scratch import materialize

SAMPLES_PER_BUCKET = 64
# Limits how many splitters are collected and sent to tasks at once. Additional buckets run in additional waves.
BUCKETS_PER_WAVE = 250_000

# Makes Spark delete shuffle files as soon as a write finishes instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_REMOVAL_RESULT_TYPE = (
    "struct<kept: binary, removed: array<struct<start: bigint, end: bigint>>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    passage_bytes: int = 50,
    bucket_records: int = 200_000,
    waves: int = 3,
) -> DataFrame:
    """Remove every substring of ``passage_bytes`` bytes that also occurs in a document with a smaller id.

    The original texts are compared as UTF-8 bytes. Matches never span documents, and repeats within a
    single document are retained. Every row is returned with ``removed``, the maximal (start, end) spans
    of removed bytes, and ``kept``, the remaining bytes. A span boundary may split a multi-byte character.

    Each task sorts ``bucket_records`` records at a time, using about 500 bytes of memory per record. Text
    yields one record per 14 bytes, so for terabyte-scale input set it as high as memory allows. Buckets are
    processed in ``waves``. Each wave rescans the texts and shuffles only its own buckets, so more waves use
    less disk. Neither setting affects the result.

    Null text is treated as empty, and long texts are not truncated. Rows with the same id are not
    deduplicated against each other, and each is processed using its own text. Rows with a null id are
    excluded from matching and left intact. Empty input produces empty output.
    """
    if not 8 <= passage_bytes <= 1000:
        raise ValueError("passage_bytes must be from 8 to 1000")
    layout = RecordLayout(passage_bytes)
    key_cols = [
        col("doc_id").cast("long").alias("doc_id"),
        F.hash("text").alias("version"),
    ]
    texts = docs.select(*key_cols, utf8_bytes("text").alias("text")).filter(
        col("doc_id").isNotNull()
    )

    splitters = _compute_splitters(texts, layout, bucket_records)
    n_buckets = splitters.count() + 1
    wave_size = min(-(-n_buckets // waves), BUCKETS_PER_WAVE)
    with configured(docs.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}):
        matches = [
            _search_wave(texts, layout, splitters, start, wave_size)
            for start in range(0, n_buckets, wave_size)
        ]

    # Packing a span into one long makes it a third as expensive to collect and shuffle as a struct.
    packed_span = shiftleft(col("start").cast("long"), 16) + col("length")
    repeats = _resolve_cross_bucket_repeats(reduce(DataFrame.unionByName, matches))
    spans = repeats.groupBy("doc_id", "version").agg(
        collect_list(packed_span).alias("stretches")
    )
    rows = docs.select(*key_cols, struct("*").alias("row")).join(
        spans, ["doc_id", "version"], "left"
    )
    result = arrow_udf(_remove_spans, _REMOVAL_RESULT_TYPE)(
        utf8_bytes("row.text"), "stretches"
    )
    return unpack_rows(
        rows.withColumn("cut", result),
        {"removed": col("cut.removed"), "kept": col("cut.kept")},
    )


def _compute_splitters(
    texts: DataFrame, layout: RecordLayout, bucket_records: int
) -> DataFrame:
    """Return the lower-bound ``key`` of every ``bucket`` except bucket 0."""
    stride = min(SAMPLES_PER_BUCKET, bucket_records)
    sample = texts.mapInArrow(
        lambda batches: sample_keys(batches, layout, stride / bucket_records),
        "key binary",
    )
    splitters = with_rank(sample, ["key"]).filter(col("rank") % stride == 0)
    return materialize(
        splitters.select((col("rank") / stride).cast("long").alias("bucket"), "key"),
        "splitters",
    )


def _search_wave(
    texts: DataFrame,
    layout: RecordLayout,
    splitters: DataFrame,
    start: int,
    n_buckets: int,
) -> DataFrame:
    """Build and search ``n_buckets`` buckets beginning at bucket ``start``, and materialize the matches."""
    bounds = (
        splitters.filter(col("bucket").between(start, start + n_buckets))
        .select("key")
        .collect()
    )
    packed_bounds = b"".join(sorted(bytes(key) for (key,) in bounds))
    bucket_range = range(1, n_buckets + 1) if start else range(n_buckets)

    def search_bucket(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from search(pa.Table.from_batches(blocks), layout)

    blocks = texts.mapInArrow(
        lambda batches: deal(batches, layout, packed_bounds, bucket_range), BLOCK_SCHEMA
    )
    # Assign buckets round-robin to balance tasks. Hash partitioning would give some several times the average load.
    partitioned = blocks.repartitionById(
        min(n_buckets, get_shuffle_partitions(texts.sparkSession)), "bucket"
    )
    return materialize(
        partitioned.groupBy("bucket").applyInArrow(search_bucket, MATCH_SCHEMA),
        "repeats",
    )


def _resolve_cross_bucket_repeats(matches: DataFrame) -> DataFrame:
    """Resolve repeats that cross bucket boundaries and union them with the within-bucket repeats.

    A bucket emits a passage only for the first document that contains it. A frequent passage spans many
    buckets, so its minimum id is found by map-side aggregation and its rows never all land in one task.
    """
    unresolved = matches.filter(col("passage").isNotNull())
    id_ranges = unresolved.groupBy("passage").agg(
        F.min("doc_id").alias("first_holder"), F.max("doc_id").alias("last")
    )
    first_doc_lookup = SkewAwareLookup(
        id_ranges.filter(col("first_holder") < col("last")).drop("last"), "passage"
    )
    joined = first_doc_lookup.join_to(unresolved, struct("doc_id", "start"))
    cross_bucket = joined.filter(col("doc_id") > col("first_holder")).drop(
        "first_holder"
    )
    return matches.filter(col("passage").isNull()).unionByName(cross_bucket)


def _remove_spans(texts: pa.Array, stretches: pa.Array) -> pa.Array:
    """Merge each document's overlapping or adjacent spans and remove them from its text."""

    def remove_from_text(
        text: bytes, packed_spans: pa.ListScalar
    ) -> tuple[bytes, list]:
        if not packed_spans.is_valid:
            return text, []
        starts, lengths = np.divmod(np.sort(packed_spans.values.to_numpy()), 1 << 16)
        ends = np.maximum.accumulate(starts + lengths)
        has_gap = starts[1:] > ends[:-1]
        starts, ends = (
            starts[np.append(True, has_gap)].tolist(),
            ends[np.append(has_gap, True)].tolist(),
        )
        remaining = b"".join(
            text[begin:end]
            for begin, end in zip([0, *ends], [*starts, len(text)], strict=True)
        )
        return remaining, list(zip(starts, ends, strict=True))

    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    results = [
        remove_from_text(text.as_py(), spans)
        for text, spans in zip(texts, stretches, strict=True)
    ]
    return pa.array(results, pa.struct({"kept": pa.binary(), "removed": spans_type}))
