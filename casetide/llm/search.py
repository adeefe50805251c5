"""Ranked lexical search using an inverted index on shared storage and integer BM25 scoring.

The index is partitioned by document. Each task builds segments from its input texts without a shuffle, so
a term that occurs in every document has one posting list per segment. A search joins each block of queries
to the posting lists of its terms, finds the top documents per segment with `casetide.llm.top_documents`,
and merges the results. Document frequencies and the mean document length are computed over the whole corpus.

Segments store no corpus-level statistics, so new documents are appended as new segments without any rewrite.
"""

import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    ln,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from casetide.llm.arrays import (
    flatten_bytes,
    mark_run_starts,
    slice_batches_by_size,
    limit_arrow_batch_size,
)
from casetide.llm.text import lower_ascii, utf8_bytes, words
from casetide.llm.top_documents import Postings, top_documents
from casetide.operators.sharding import SkewAwareLookup
from casetide.session import get_shuffle_partitions
from casetide.storage.files import Folder
from casetide.storage.scratch import materialize

SEGMENT_BYTES = 16 << 20

# A term is a run of ASCII letters, digits or non-ASCII characters. Only A-Z are lowercased.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM_BYTES = np.array(
    [
        code if code > 127 or chr(code).isalnum() else 32
        for code in bytes(range(256)).lower()
    ],
    "u1",
)
_TEXT_BYTES_PER_BATCH = 1 << 20
_TERMS_PER_BATCH = 4096
# A segment id is the id of the task that built it, followed by a sequence number of this many bits.
_SEGMENT_BITS = 32
# Contains one commit marker per completed batch of documents. Each marker names the batch's segment folder.
_BATCHES_FOLDER = "batches"

# Each row holds either one term's postings in a segment or, if the term is null, the segment's document metadata.
_INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "is_postings": pa.bool_(),
        "term": pa.string(),
        "n_docs": pa.int64(),
        "n_terms": pa.int64(),
        "places": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: ``k1`` in tenths and ``b`` in percent. Scores are integers, so ties are exact on any machine."""

    k1_tenths: int = 8
    b_percent: int = 75

    def length_norms(self, lengths: list[int], n_docs: int, n_terms: int) -> np.ndarray:
        """Return ``k1 * (1 - b + b * length / mean length)`` in thousandths."""
        percents = [
            100 - self.b_percent + self.b_percent * length * n_docs // n_terms
            for length in lengths
        ]
        return self.k1_tenths * np.array(percents, np.int64)

    @staticmethod
    def impacts(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return ``count / (count + norm)`` in millionths."""
        return 1_000_000_000 * counts // (1000 * counts + norms)


DEFAULT_BM25 = Bm25()


class SearchIndex:
    """An inverted index stored in ``folder``. Any session can open it and search a snapshot as of that time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Folder(spark, folder)
        parts = [
            self._folder.read_text(f"{_BATCHES_FOLDER}/{name}")
            for name in self._folder.names(_BATCHES_FOLDER)
        ]
        if not parts:
            raise FileNotFoundError(f"No search index has been built in {folder}")
        paths = [f"{self._folder.path}/{part}" for part in parts]
        reader = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).option(
            "basePath", folder
        )
        self._postings = reader.parquet(*paths).where("is_postings")
        self._segments = reader.parquet(*paths).where("NOT is_postings")
        totals = (zeroifnull(F.sum(name)) for name in ("n_docs", "n_terms"))
        n_tasks = zeroifnull(shiftright(F.max("segment"), _SEGMENT_BITS) + 1)
        self.n_docs, self.n_terms, self._n_tasks = self._segments.agg(
            *totals, n_tasks
        ).first()

    @classmethod
    def build(
        cls, docs: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES
    ) -> "SearchIndex":
        """Build a new index of all terms in ``docs`` and write it to ``folder``.

        A segment is flushed after the batch that brings it to ``segment_bytes`` of text, and building it uses
        about ten times that much memory. Long texts are not truncated. Null texts and texts without terms are
        skipped and excluded from all statistics. Every other row is indexed as a document, including duplicates
        and rows with a null id. Extra columns are ignored, and empty input produces an empty index.
        """
        target = Folder(docs.sparkSession, folder)
        if target.names(_BATCHES_FOLDER):
            raise FileExistsError(f"{folder} already holds a search index")
        _write_batch(docs, target, f"{_BATCHES_FOLDER}/built", 0, segment_bytes)
        return cls(docs.sparkSession, folder)

    def add(
        self, docs: DataFrame, batch: str, segment_bytes: int = SEGMENT_BYTES
    ) -> "SearchIndex":
        """Append documents, indexing them as `build` does, and return the reopened index.

        Search results are the same as if all documents had been indexed at once. Each batch is committed
        atomically, and a batch name that is already committed is skipped, so an interrupted job is safe
        to rerun. Concurrent writers are not supported.
        """
        spark = docs.sparkSession
        marker = f"{_BATCHES_FOLDER}/added-{quote(batch, safe='')}"
        if not self._folder.exists(marker):
            _write_batch(
                docs,
                self._folder,
                marker,
                SearchIndex(spark, self._folder.path)._n_tasks,
                segment_bytes,
            )
        return SearchIndex(spark, self._folder.path)

    def search(
        self,
        items: DataFrame,
        count: int = 10,
        bm25: Bm25 = DEFAULT_BM25,
        short_share: float = 0.25,
        block_items: int = 2000,
    ) -> DataFrame:
        """Return the top ``count`` documents (``rank``, ``doc_id``, ``score``) per query item (``item_id``, ``text``).

        The score is the sum of inverse document frequency (in thousandths) times impact over the item's terms,
        including repeats. Only positive scores are returned. Ties are broken by ascending ``doc_id``, nulls last.

        Posting lists that cover at most ``short_share`` of a segment's documents are scored term-at-a-time. Each
        task holds one segment and a block of about ``block_items`` items at once. Neither setting affects the result.

        Items may be of any length. An item with null text or no indexed terms returns no rows. Duplicate rows
        count once, and different texts with the same id, including a null id, are combined into one item. Extra
        columns are ignored, and empty input produces empty output.
        """
        if count < 1:
            raise ValueError("count must be at least 1")
        n_docs, n_terms = self.n_docs, self.n_terms

        def search_segment(postings: pa.Table, segment: pa.Table) -> pa.Table:
            norms = bm25.length_norms(
                pc.list_flatten(segment["counts"]).to_pylist(), n_docs, n_terms
            )
            doc_ids = pc.list_flatten(segment["doc_ids"])
            return _search_segment(
                postings,
                doc_ids,
                _score_postings(postings, norms, bm25),
                count,
                short_share * len(norms),
            )

        items = materialize(items.select("item_id", "text").distinct(), "items")
        n_blocks = max(1, -(-items.count() // block_items))
        query_terms = SkewAwareLookup(self._weighted_terms(items, n_blocks), "term")
        postings = query_terms.join_to_few(
            self._postings.select("term", "segment", "places", "counts"), "segment"
        )
        blocks = explode(sequence(lit(0), lit(n_blocks - 1))).alias("block")
        segments = self._segments.select("segment", "doc_ids", "counts", blocks)
        # An explicit partition count stops Spark from coalescing partitions that are small but expensive to search.
        n_partitions = get_shuffle_partitions(items.sparkSession)
        group_keys = ["segment", "block"]
        postings, segments = (
            df.repartition(n_partitions, *group_keys).groupBy(*group_keys)
            for df in (postings, segments)
        )
        schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, doc_id bigint, score bigint"
        hits = postings.cogroup(segments).applyInArrow(search_segment, schema)

        rank = row_number().over(
            Window.partitionBy("item_id").orderBy(
                desc("score"), asc_nulls_last("doc_id")
            )
        )
        return hits.select("item_id", rank.alias("rank"), "doc_id", "score").where(
            col("rank") <= count
        )

    def _weighted_terms(self, items: DataFrame, n_blocks: int) -> DataFrame:
        """Per ``term`` and item ``block``, return the IDF ``weight`` and the items (``askers``: item_id, repeats)."""
        block = pmod(F.hash("item_id"), lit(n_blocks)).alias("block")
        terms = items.select(
            "item_id", explode(words(lower_ascii("text"), TERM_PATTERN)).alias("term")
        )
        term_freqs = terms.groupBy("item_id", "term").agg(F.count("*").alias("repeats"))
        items_by_term = term_freqs.groupBy("term", block).agg(
            collect_list(struct("item_id", "repeats")).alias("askers")
        )

        vocabulary = SkewAwareLookup(terms.select("term").distinct(), "term")
        doc_freqs = vocabulary.join_to_few(
            self._postings.select("term", "segment", "n_docs"), "segment", "left_semi"
        )
        idf = floor(
            1000 * ln(lit(2 * self.n_docs + 2) / (2 * F.sum("n_docs") + 1))
        ).alias("weight")
        return items_by_term.join(
            doc_freqs.groupBy("term").agg(idf).where(col("weight") > 0).hint("merge"),
            "term",
        )


def _write_batch(
    docs: DataFrame, folder: Folder, marker: str, task_offset: int, segment_bytes: int
) -> None:
    """Write the segments for ``docs`` to a new subfolder, then commit them by writing the ``marker`` file."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment_id = (
            task_offset + TaskContext.get().partitionId()
        ) << _SEGMENT_BITS
        for segment_id, texts in enumerate(
            _coalesce_batches(batches, segment_bytes), first_segment_id
        ):
            yield from _build_inverted_index(texts, segment_id)
            pa.default_memory_pool().release_unused()

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), utf8_bytes("text").alias("text")
    )
    index_rows = texts.mapInArrow(index_partition, from_arrow_schema(_INDEX_SCHEMA))
    part = f"part={uuid.uuid4()}"
    with limit_arrow_batch_size(docs.sparkSession):
        index_rows.write.parquet(f"{folder.path}/{part}", partitionBy="is_postings")
    folder.write_text(marker, part)


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of at least ``min_bytes``. The last table may be smaller."""
    pending, pending_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= min_bytes:
            yield pa.Table.from_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.Table.from_batches(pending)


def _build_inverted_index(texts: pa.Table, segment_id: int) -> Iterator[pa.RecordBatch]:
    """Yield the index rows for one segment. Document ordinals (``places``) are assigned in ``doc_id`` order."""
    doc_ids, lengths, terms = _tokenize_texts(texts.sort_by("doc_id"))
    if not len(doc_ids):
        return
    yield _build_index_batch(
        segment_id,
        n_docs=[len(doc_ids)],
        n_terms=[len(terms)],
        counts=[lengths],
        doc_ids=[doc_ids],
    )

    term_doc_keys = terms.indices.to_numpy() * np.int64(len(doc_ids))
    term_doc_keys += np.repeat(np.arange(len(doc_ids), dtype=np.int32), lengths)
    term_doc_keys.sort()
    for first_term in range(0, len(terms.dictionary), _TERMS_PER_BATCH):
        start, end = term_doc_keys.searchsorted(
            [first_term * len(doc_ids), (first_term + _TERMS_PER_BATCH) * len(doc_ids)]
        )
        run_starts = start + np.flatnonzero(mark_run_starts(term_doc_keys[start:end]))
        term_ids, doc_ordinals = np.divmod(term_doc_keys[run_starts], len(doc_ids))
        offsets = np.append(
            np.flatnonzero(mark_run_starts(term_ids)), len(doc_ordinals)
        )
        yield _build_index_batch(
            segment_id,
            term=terms.dictionary[first_term : first_term + _TERMS_PER_BATCH],
            n_docs=np.diff(offsets),
            places=pa.ListArray.from_arrays(offsets, doc_ordinals),
            counts=pa.ListArray.from_arrays(offsets, np.diff(run_starts, append=end)),
        )


def _tokenize_texts(
    texts: pa.Table,
) -> tuple[list[int | None], np.ndarray, pa.DictionaryArray]:
    """Return the ids, token counts and flattened, dictionary-encoded tokens of the texts that contain terms."""
    doc_ids, chunks = [], []
    for batch in slice_batches_by_size(
        texts.to_batches(), "text", _TEXT_BYTES_PER_BATCH
    ):
        data, offsets = flatten_bytes(batch["text"])
        normalized = pa.LargeStringArray.from_buffers(
            len(batch), pa.py_buffer(offsets), pa.py_buffer(_TERM_BYTES[data])
        )
        trimmed = pc.ascii_trim_whitespace(normalized).cast(pa.string())
        has_terms = pc.not_equal(trimmed, "")
        doc_ids += batch["doc_id"].filter(has_terms).to_pylist()
        chunks.append(pc.ascii_split_whitespace(trimmed.filter(has_terms)))
    tokens = pa.chunked_array(chunks)
    return (
        doc_ids,
        pc.list_value_length(tokens).to_numpy(),
        pc.list_flatten(tokens).dictionary_encode().combine_chunks(),
    )


def _build_index_batch(segment_id: int, **columns) -> pa.RecordBatch:
    n_rows = len(columns["n_docs"])
    null_columns = {field.name: pa.nulls(n_rows, field.type) for field in _INDEX_SCHEMA}
    constant_columns = {
        "segment": np.full(n_rows, segment_id),
        "is_postings": np.full(n_rows, "term" in columns),
    }
    return pa.record_batch(null_columns | constant_columns | columns, _INDEX_SCHEMA)


def _score_postings(
    posting_lists: pa.Table, norms: np.ndarray, bm25: Bm25
) -> Iterator[Postings]:
    """Yield the postings for each row of ``posting_lists``, converting term frequencies to BM25 impacts."""
    for doc_ordinals, term_freqs in zip(
        posting_lists["places"], posting_lists["counts"], strict=True
    ):
        doc_ordinals = doc_ordinals.values.to_numpy().astype(np.int64)
        impacts = bm25.impacts(
            term_freqs.values.to_numpy().astype(np.int64), norms[doc_ordinals]
        )
        yield Postings(doc_ordinals, impacts, int(impacts.max()))


def _search_segment(
    posting_lists: pa.Table,
    doc_ids: pa.ChunkedArray,
    scored: Iterable[Postings],
    count: int,
    short_list_limit: float,
) -> pa.Table:
    terms_by_item = defaultdict(list)
    for postings, weight, items in zip(
        scored,
        posting_lists["weight"].to_pylist(),
        posting_lists["askers"].to_pylist(),
        strict=True,
    ):
        for item in items:
            terms_by_item[item["item_id"]].append((weight * item["repeats"], postings))
    hits = [
        (item_id, *hit)
        for item_id, terms in terms_by_item.items()
        for hit in top_documents(terms, count, short_list_limit)
    ]
    item_ids, doc_ordinals, scores = zip(*hits, strict=True) if hits else ((), (), ())
    return pa.table(
        {
            "item_id": pa.array(
                item_ids, posting_lists["askers"].type.value_type["item_id"].type
            ),
            "doc_id": doc_ids.take(pa.array(doc_ordinals, pa.int64())),
            "score": pa.array(scores, pa.int64()),
        }
    )
