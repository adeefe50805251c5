"""Cross-document line deduplication, backed by an incremental index that supports inserts and deletes.

A line's key is its 128-bit digest after trimming ASCII whitespace and lowercasing A-Z.
The index has three tables, and each update appends only its changes to them:

``references``  reference counts per document and key, stored as signed deltas;
``counts``      for keys that are or were repeated, the document count and the owner (the smallest id);
``filters``     one cuckoo filter per shard, containing the currently repeated keys.

A lookup probes the filters first, and only the few keys that pass are checked against the exact counts
to eliminate false positives. The counts also determine when a key is inserted into or deleted from its filter,
and are used to rebuild a full filter. Deleting a document transfers ownership of each of its lines to the
next document that contains it.
"""

import json
import math
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from casetide.llm.arrays import flatten_bytes, mark_run_starts, limit_arrow_batch_size
from casetide.llm.cuckoo import KEY_BYTES, CuckooFilter
from casetide.llm.rows import DOCUMENT_KEY_TYPE, document_key, pack_rows, unpack_rows
from casetide.llm.text import let, null_to_empty, utf8_bytes
from casetide.operators.sharding import SkewAwareLookup
from casetide.session import get_shuffle_partitions, create_small_dataframe
from casetide.storage.files import Folder
from casetide.storage.scratch import materialize, scratch_scope

_SCHEMAS = {
    "references": "key binary, doc_id bigint, change bigint",
    "counts": "key binary, n_docs bigint, owner bigint, was_repeated boolean, number bigint",
    "filters": "shard bigint, filter binary, number bigint",
}


@dataclass(frozen=True)
class _IndexUpdate:
    """Metadata for one update: its table location, its batch ids, and the resulting index settings and size.

    If ``is_whole`` is true, the update is a full snapshot of the index and earlier updates are not read.
    """

    number: int
    folder: str
    is_whole: bool
    batches: list[str]
    min_chars: int
    n_shards: int
    n_repeated: int


class LineIndex:
    """A line deduplication index stored at ``path``. Supports only one writer at a time.

    Lines with fewer than ``min_chars`` code points after normalization are never dropped. A new index starts
    with ``n_shards`` shards, defaulting to the session's shuffle partition count; an existing index keeps its
    stored values for both settings. Each task holds one shard's filter in memory, so the index is resharded when
    the average number of repeated keys per shard exceeds ``shard_keys``. Once the index has ``max_updates``
    updates, it is compacted before the next one.

    Updates commit atomically, so an interrupted update can be retried. Passing a ``batch_id`` also makes the
    update idempotent: rerunning it after it has committed is a no-op.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_chars: int = 10,
        n_shards: int | None = None,
        shard_keys: int = 1_000_000,
        max_updates: int = 32,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._shard_keys = shard_keys
        self._max_updates = max_updates
        self._empty = _IndexUpdate(
            -1, "", True, [], min_chars, n_shards or get_shuffle_partitions(spark), 0
        )
        self._updates: list[_IndexUpdate] = []
        for name in reversed(self._folder.names("updates")):
            self._updates.insert(
                0, _IndexUpdate(**json.loads(self._folder.read_text(f"updates/{name}")))
            )
            if self._updates[0].is_whole:
                break

    def insert(self, docs: DataFrame, batch_id: str | None = None) -> None:
        """Index documents. Rows with the same id count as one document, and rows with a null id are skipped."""
        self._update(_build_references(self._lines(docs)), batch_id)

    def insert_and_drop(
        self, docs: DataFrame, batch_id: str | None = None
    ) -> DataFrame:
        """Run `insert` and then `drop_repeated_lines` on the documents, hashing each line only once."""
        lines = self._stored_lines(docs)
        self._update(_build_references(lines), batch_id)
        return self._without_repeats(docs, lines)

    def delete(self, docs: DataFrame, batch_id: str | None = None) -> None:
        """Undo the insertion of these rows. References that are not in the index are ignored."""
        with scratch_scope(self._spark), limit_arrow_batch_size(self._spark):
            requested = materialize(
                _sum_reference_changes(_build_references(self._lines(docs))).toDF(
                    "key", "doc_id", "asked"
                ),
                "deletions",
            )
            existing = _sum_reference_changes(
                self._read("references").join(requested, ["key", "doc_id"], "left_semi")
            )
            change = (-least("asked", "change")).alias("change")
            self._update(
                requested.join(existing, ["key", "doc_id"]).select(
                    "key", "doc_id", change
                ),
                batch_id,
            )

    def delete_ids(self, ids: DataFrame, batch_id: str | None = None) -> None:
        """Delete all references for each ``doc_id``, for takedowns where the text is no longer available."""
        with scratch_scope(self._spark):
            id_lookup = SkewAwareLookup(
                ids.select(col("doc_id").cast("long").alias("doc_id")).distinct(),
                "doc_id",
            )
            existing = _sum_reference_changes(
                id_lookup.join_to_few(self._read("references"), "key", "left_semi")
            )
            self._update(
                existing.filter(col("change") > 0).withColumn("change", -col("change")),
                batch_id,
            )

    def compact(self) -> None:
        """Merge all updates into one snapshot, omitting deleted entries. Results and known batch ids are unchanged.

        Files from earlier updates are retained for active readers. Any data folder not listed by `folders` can
        be removed later.
        """
        update = self._next_update(
            [batch_id for previous in self._updates for batch_id in previous.batches],
            is_whole=True,
        )
        self._store(
            update,
            "references",
            _sum_reference_changes(self._read("references")).filter(col("change") != 0),
        )
        counts = self._store(
            update,
            "counts",
            _get_repeated_keys(self._read("counts")).withColumn(
                "was_repeated", lit(False)
            ),
        )
        self._store(update, "filters", _build_shard_filters(counts, update.n_shards))
        self._publish(update)

    def folders(self) -> list[str]:
        """Return the folders under ``data`` that the index currently reads."""
        return [f"{self._folder.path}/{update.folder}" for update in self._updates]

    def drop_repeated_lines(self, docs: DataFrame) -> DataFrame:
        """Remove from each ``text`` the lines that occur in multiple indexed documents and have a different owner.

        Texts are split on line feeds, and the remaining lines are rejoined with them. All rows are returned,
        with ``n_lines`` (the original line count) and ``n_dropped``. A document keeps every copy of a line that
        it owns or that no other document contains.

        A null or empty text counts as one empty line and is returned as an empty string. Texts and lines are
        never truncated. Rows with the same id share ownership, but each keeps its own text. A row with a null id
        owns no lines. Empty input produces empty output.
        """
        return self._without_repeats(docs, self._stored_lines(docs))

    def _without_repeats(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        candidate_keys = materialize(
            self._probe(lines.select("key").distinct()), "suspect-keys"
        )
        owners = _get_repeated_keys(
            self._read("counts").join(candidate_keys, "key", "left_semi")
        ).select("key", "owner")
        repeated_lines = SkewAwareLookup(owners, "key").join_to_few(lines, "document")
        lines_to_drop = repeated_lines.filter(
            ~col("owner").eqNullSafe(col("document.doc_id"))
        )
        drop_lookup = SkewAwareLookup(
            lines_to_drop.groupBy("document").agg(collect_set("line").alias("dropped")),
            "document",
        )
        output_columns = _drop_lines(null_to_empty("row.text"), col("dropped"))
        result_df = drop_lookup.join_to_few(pack_rows(docs), how="left").withColumns(
            output_columns
        )
        return unpack_rows(
            result_df, {name: result_df[name] for name in output_columns}
        )

    @property
    def _last(self) -> _IndexUpdate:
        return self._updates[-1] if self._updates else self._empty

    def _lines(self, docs: DataFrame) -> DataFrame:
        """Return the ``document``, ``line`` number and ``key`` of each line that meets the minimum length."""
        min_chars = self._last.min_chars
        texts = docs.select(document_key(), utf8_bytes("text").alias("text"))
        schema = f"document {DOCUMENT_KEY_TYPE}, line int, key binary"
        return texts.mapInArrow(
            lambda batches: _extract_line_keys(batches, min_chars), schema
        )

    def _stored_lines(self, docs: DataFrame) -> DataFrame:
        with limit_arrow_batch_size(self._spark):
            return materialize(self._lines(docs), "lines")

    def _update(self, changes: DataFrame, batch_id: str | None) -> None:
        """Write the reference deltas and the affected counts and filters, then commit all three."""
        if any(batch_id in update.batches for update in self._updates):
            return
        if len(self._updates) >= self._max_updates:
            self.compact()
        update = self._next_update(
            [] if batch_id is None else [batch_id], is_whole=not self._updates
        )
        with scratch_scope(self._spark), limit_arrow_batch_size(self._spark):
            counts = self._store(
                update,
                "counts",
                self._changed_counts(self._store(update, "references", changes)),
            )
            (n_repeated_delta,) = counts.agg(
                count_if(col("n_docs") > 1) - count_if("was_repeated")
            ).first()
            update = replace(update, n_repeated=update.n_repeated + n_repeated_delta)
            if update.n_repeated > update.n_shards * self._shard_keys:
                update = replace(
                    update, n_shards=math.ceil(2 * update.n_repeated / self._shard_keys)
                )
                filters = _build_shard_filters(
                    _get_repeated_keys(self._read("counts").unionByName(counts)),
                    update.n_shards,
                )
            else:
                filters = self._changed_filters(counts)
            self._store(update, "filters", filters)
        self._publish(update)

    def _changed_counts(self, changes: DataFrame) -> DataFrame:
        """Recompute counts for the keys in ``changes``, returning only those that are or were repeated."""
        references = self._read("references")
        previous_counts = self._read("counts")
        if self._updates:
            changed_keys = SkewAwareLookup(changes.select("key").distinct(), "key")
            references = changed_keys.join_to(references, "doc_id", "left_semi")
            previous_counts = changed_keys.join_to(previous_counts, how="left_semi")
        net_references = _sum_reference_changes(references.unionByName(changes))
        active_doc_id = when(col("change") > 0, col("doc_id"))
        new_counts = net_references.groupBy("key").agg(
            count(active_doc_id).alias("n_docs"), F.min(active_doc_id).alias("owner")
        )
        counts = new_counts.join(
            _get_repeated_keys(previous_counts).select(
                "key", lit(True).alias("was_repeated")
            ),
            "key",
            "left",
        )
        return counts.fillna(False, ["was_repeated"]).filter(
            (col("n_docs") > 1) | col("was_repeated")
        )

    def _changed_filters(self, counts: DataFrame) -> DataFrame:
        """Return updated filters for the shards in which the new ``counts`` change whether a key is repeated."""
        is_repeated = col("n_docs") > 1
        n_shards = self._last.n_shards
        key_changes = counts.filter(is_repeated != col("was_repeated")).select(
            _shard_id(n_shards), "key", is_repeated.alias("enters")
        )
        stored_filters = self._filters().join(
            key_changes.select("shard").distinct(), "shard", "left_semi"
        )
        cogrouped = key_changes.groupBy("shard").cogroup(
            stored_filters.groupBy("shard")
        )
        updated_filters = materialize(
            cogrouped.applyInArrow(
                _apply_filter_changes, "shard bigint, filter binary"
            ),
            "filters",
        )
        full_shards = updated_filters.filter(isnull("filter"))
        if full_shards.isEmpty():
            return updated_filters
        count_history = (
            self._read("counts").unionByName(counts).select("*", _shard_id(n_shards))
        )
        rebuilt_filters = _build_shard_filters(
            _get_repeated_keys(count_history.join(full_shards, "shard", "left_semi")),
            n_shards,
        )
        return updated_filters.filter(isnotnull("filter")).unionByName(rebuilt_filters)

    def _probe(self, keys: DataFrame) -> DataFrame:
        """Return the ``keys`` that their shard's filter may contain.

        ``keys`` must be distinct. They are streamed through the filter, so there is no limit on their number.
        """
        probe_df = keys.select(_shard_id(self._last.n_shards), "key").unionByName(
            self._filters(), allowMissingColumns=True
        )
        filter_first_order = 2 * col("shard") + isnull("filter").cast("int")
        return (
            probe_df.repartition("shard")
            .sortWithinPartitions(filter_first_order)
            .mapInArrow(_probe_filters, "key binary")
        )

    def _filters(self) -> DataFrame:
        compatible_updates = [
            update for update in self._updates if update.n_shards == self._last.n_shards
        ]
        return _latest(self._read("filters", compatible_updates), "shard", ["filter"])

    def _next_update(self, batches: list[str], is_whole: bool) -> _IndexUpdate:
        folder = f"data/{uuid.uuid4().hex}"
        return replace(
            self._last,
            number=self._last.number + 1,
            folder=folder,
            is_whole=is_whole,
            batches=batches,
        )

    def _store(self, update: _IndexUpdate, table_name: str, df: DataFrame) -> DataFrame:
        versioned_df = df.withColumn("number", lit(update.number).cast("long"))
        versioned_df.write.parquet(f"{self._folder.path}/{update.folder}/{table_name}")
        return self._read(table_name, [update])

    def _publish(self, update: _IndexUpdate) -> None:
        self._folder.write_text(
            f"updates/{update.number:012d}.json", json.dumps(asdict(update))
        )
        self._updates = [update] if update.is_whole else [*self._updates, update]

    def _read(
        self, table_name: str, updates: list[_IndexUpdate] | None = None
    ) -> DataFrame:
        paths = [
            f"{self._folder.path}/{update.folder}/{table_name}"
            for update in updates or self._updates
        ]
        schema = _SCHEMAS[table_name]
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_dataframe(self._spark, [], schema)
        )


def _drop_lines(text: Column, line_numbers: Column) -> dict[str, Column]:
    """Return columns for ``text`` with ``line_numbers`` removed (none if null), ``n_lines`` and ``n_dropped``."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_numbers, lambda line_number: lines[line_number]), "\n"
        )

    return {
        "text": when(line_numbers.isNull(), text).otherwise(
            let(split(text, "\n"), join_remaining_lines)
        ),
        "n_lines": size(split(text, "\n")).cast("long"),
        "n_dropped": size(coalesce(line_numbers, array())).cast("long"),
    }


def _build_references(lines: DataFrame) -> DataFrame:
    return lines.select(
        "key", "document.doc_id", lit(1).cast("long").alias("change")
    ).filter(isnotnull("doc_id"))


def _shard_id(n_shards: int) -> Column:
    return pmod(xxhash64("key"), lit(n_shards)).alias("shard")


def _get_repeated_keys(counts: DataFrame) -> DataFrame:
    """Return the ``key``, ``n_docs`` and ``owner`` of each key whose latest document count exceeds one."""
    return _latest(counts, "key", ["n_docs", "owner"]).filter(col("n_docs") > 1)


def _build_shard_filters(keys: DataFrame, n_shards: int) -> DataFrame:
    """Build a cuckoo filter for each non-empty shard of ``keys``, which must be distinct."""
    by_shard = keys.select(_shard_id(n_shards), "key").groupBy("shard")
    return by_shard.applyInArrow(_build_filter, "shard bigint, filter binary")


def _sum_reference_changes(references: DataFrame) -> DataFrame:
    return references.groupBy("key", "doc_id").agg(F.sum("change").alias("change"))


def _latest(df: DataFrame, key_col: str, value_cols: list[str]) -> DataFrame:
    """Return ``value_cols`` from the latest update for each value of ``key_col``."""
    return df.groupBy(key_col).agg(
        *(max_by(name, "number").alias(name) for name in value_cols)
    )


def _extract_line_keys(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, line_numbers, keys = [], [], []
        for row_index, text in enumerate(batch["text"]):
            for line_number, line in enumerate(
                map(bytes.strip, text.as_py().lower().split(b"\n"))
            ):
                if (
                    len(line) >= 4 * min_chars
                    or len(line.decode(errors="replace")) >= min_chars
                ):
                    row_indices.append(row_index)
                    line_numbers.append(line_number)
                    keys.append(blake2b(line, digest_size=KEY_BYTES).digest())
        documents = batch["document"].take(pa.array(row_indices, pa.int32()))
        columns = [
            documents,
            pa.array(line_numbers, pa.int32()),
            pa.array(keys, pa.binary()),
        ]
        yield pa.record_batch(columns, ["document", "line", "key"])


def _get_key_bytes(table: pa.Table) -> np.ndarray:
    return flatten_bytes(table["key"].combine_chunks())[0]


def _serialize_filter(
    shard_rows: pa.Table, cuckoo_filter: CuckooFilter | None
) -> pa.Table:
    return pa.table(
        {
            "shard": shard_rows["shard"][:1],
            "filter": pa.array(
                [cuckoo_filter and cuckoo_filter.to_bytes()], pa.binary()
            ),
        }
    )


def _build_filter(keys: pa.Table) -> pa.Table:
    return _serialize_filter(keys, CuckooFilter.of(_get_key_bytes(keys)))


def _apply_filter_changes(moves: pa.Table, stored: pa.Table) -> pa.Table:
    """Apply the key inserts and deletes in ``moves`` to a shard's filter. The filter is null if it overflows."""
    if not stored.num_rows:
        return _build_filter(moves)
    cuckoo_filter = CuckooFilter(stored["filter"][0].as_py())
    cuckoo_filter.delete(_get_key_bytes(moves.filter(pc.invert(moves["enters"]))))
    return _serialize_filter(
        moves,
        (
            cuckoo_filter
            if cuckoo_filter.insert(_get_key_bytes(moves.filter(moves["enters"])))
            else None
        ),
    )


def _probe_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the keys that pass their shard's filter. Rows must be sorted by shard, with any filter row first."""
    filter_shard, cuckoo_filter = None, None
    for batch in batches:
        shards = batch["shard"].to_numpy()
        for start, stop in pairwise(
            [*np.flatnonzero(mark_run_starts(shards)), len(shards)]
        ):
            rows = batch.slice(start, stop - start)
            if rows["filter"][0].is_valid:
                filter_shard = shards[start]
                cuckoo_filter = CuckooFilter(rows["filter"][0].as_py())
                rows = rows.slice(1)
            if shards[start] == filter_shard and rows.num_rows:
                yield rows.select(["key"]).filter(
                    cuckoo_filter.contains(flatten_bytes(rows["key"])[0])
                )
