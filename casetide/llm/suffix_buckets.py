"""Executor-side logic for `casetide.llm.repeated_passages`: range-partition suffixes and search each bucket.

A *passage* is the first ``passage_bytes`` bytes of a suffix. Shuffling one passage per byte of text would
multiply the corpus size by that length. Instead, each passage is keyed by the suffix at its *anchor*: the
position in its first half with the lowest hash (a minimizer; Roberts et al., 2004). Identical passages
have the same anchor and therefore the same leading bytes as their key. Adjacent passages usually share an
anchor, so they are packed into one *record* that is only slightly larger than a single passage. Every
passage belongs to exactly one record, and equality is always checked on bytes, never on hashes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casetide.llm.arrays import (
    flatten_bytes,
    reduce_over_runs,
    mark_run_starts,
    slice_batches_by_size,
)
from casetide.llm.suffix_sort import (
    DIGIT_BYTES,
    to_digits,
    multikey_quicksort,
    padded_width,
    extract_substrings,
)

BLOCK_SCHEMA = (
    "bucket int, n_records bigint, compressed boolean, labels binary, texts binary"
)
MATCH_SCHEMA = "doc_id bigint, version int, start int, length int, passage binary"

# A record holds ``count`` passages from document offset ``start``; ``lead`` is the anchor's offset in the record.
_LABEL_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("version", "<i4"),
        ("start", "<i4"),
        ("lead", "<i2"),
        ("count", "<i2"),
    ]
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64((1 << 20) - 1)
_SCAN_BYTES = 1 << 15
_SLICE_BYTES = 6 << 20
_RECORDS_PER_BATCH = 500_000
_COMPRESSION_THRESHOLD = 32


@dataclass(frozen=True)
class RecordLayout:
    """Record dimensions derived from the passage length."""

    passage_bytes: int

    @property
    def leading_bytes(self) -> int:
        """The number of bytes, starting at the anchor, shared by every passage with that anchor."""
        return max(self.passage_bytes // 2 // DIGIT_BYTES, 1) * DIGIT_BYTES

    @property
    def reach(self) -> int:
        """The minimizer window size, i.e. the number of candidate anchor positions in a passage."""
        return self.passage_bytes - self.leading_bytes + 1

    @property
    def record_bytes(self) -> int:
        """The padded width of a record's text, in bytes."""
        return padded_width(self.passage_bytes + self.reach - 1)


@dataclass(frozen=True)
class _Records:
    """A batch of records whose texts are referenced by their offsets (``places``) into ``data``."""

    shape: RecordLayout
    data: np.ndarray
    places: np.ndarray
    labels: np.ndarray

    def salts(self, indices: np.ndarray | slice, seed: int = 0) -> np.ndarray:
        """Return a pseudorandom salt per record that is deterministic across task attempts."""
        labels = self.labels[indices]
        salts = np.full(len(labels), seed, np.uint64) * _HASH_MULTIPLIER
        for field in ("doc_id", "start", "version"):
            salts = (
                salts ^ (salts >> np.uint64(29)) ^ labels[field].astype(np.uint64)
            ) * _HASH_MULTIPLIER
        return salts

    def keys(self, indices: np.ndarray) -> np.ndarray:
        """Return the partition keys: the leading bytes plus a salt that lets hot keys span several buckets."""
        width = self.shape.leading_bytes
        prefixes = extract_substrings(
            self.data, self.places[indices] + self.labels["lead"][indices], width, width
        )
        return np.hstack(
            [
                prefixes,
                self.salts(indices)
                .astype(">u8")
                .view(np.uint8)
                .reshape(-1, DIGIT_BYTES),
            ]
        )

    def ranges(self, splitters: np.ndarray) -> np.ndarray:
        """Return each record's bucket index, the number of splitters less than or equal to its key.

        The first digit is usually enough, so full keys are compared only on ties.
        """
        digits = np.ndarray(
            len(self.data) - DIGIT_BYTES + 1, ">u8", self.data, strides=(1,)
        )
        first_digits = digits[self.places + self.labels["lead"]].astype(np.uint64)
        bounds = to_digits(splitters)[0]
        buckets = np.searchsorted(bounds, first_digits)
        tied = np.flatnonzero(np.append(bounds, np.uint64(0))[buckets] == first_digits)
        key_dtype = f"S{splitters.shape[1]}"
        buckets[tied] = np.searchsorted(
            splitters.view(key_dtype).ravel(),
            self.keys(tied).view(key_dtype).ravel(),
            "right",
        )
        return buckets

    def texts(self, indices: np.ndarray) -> np.ndarray:
        lengths = self.labels["count"][indices] + self.shape.passage_bytes - 1
        return extract_substrings(
            self.data, self.places[indices], lengths, self.shape.record_bytes
        )


def sample_keys(
    batches: Iterable[pa.RecordBatch], layout: RecordLayout, fraction: float
) -> Iterator[pa.RecordBatch]:
    """Yield the partition keys of approximately ``fraction`` of the records."""
    for records in _iter_records(batches, layout):
        keys = records.keys(
            np.flatnonzero(records.salts(slice(None), seed=1) <= fraction * 2.0**64)
        )
        yield pa.record_batch({"key": _to_binary_array(keys)})


def deal(
    batches: Iterable[pa.RecordBatch],
    layout: RecordLayout,
    splitters: bytes,
    bucket_range: range,
) -> Iterator[pa.RecordBatch]:
    """Range-partition records by the concatenated ``splitters`` and yield the blocks within ``bucket_range``."""
    bounds = np.frombuffer(splitters, np.uint8).reshape(
        -1, layout.leading_bytes + DIGIT_BYTES
    )
    for records in _iter_records(batches, layout):
        buckets = records.ranges(bounds)
        selected = np.flatnonzero(
            (buckets >= bucket_range.start) & (buckets < bucket_range.stop)
        )
        selected = selected[np.argsort(buckets[selected], kind="stable")]
        # With very many buckets, most blocks hold only one or two records and are not worth compressing.
        in_large_block = (
            np.bincount(buckets)[buckets[selected]] >= _COMPRESSION_THRESHOLD
        )
        for compressed in (False, True):
            if len(indices := selected[in_large_block == compressed]):
                yield _pack_blocks(
                    buckets[indices],
                    records.labels.take(indices),
                    records.texts(indices),
                    compressed,
                )


def search(blocks: pa.Table, layout: RecordLayout) -> Iterator[pa.RecordBatch]:
    """Sort one bucket and yield the spans that also occur in it under a smaller ``doc_id``.

    The first and last runs of equal leading bytes may continue in adjacent buckets. Unresolved passages
    in those runs are emitted with their bytes so that they can be compared across bucket boundaries.
    """
    labels, data = _unpack_blocks(blocks, layout)
    doc_ids, anchor_offsets, counts = (
        np.ascontiguousarray(labels[field]) for field in ("doc_id", "lead", "count")
    )
    positions = np.arange(len(labels)) * layout.record_bytes

    def filter_candidates(records: np.ndarray) -> np.ndarray:
        """Keep the records whose run spans multiple documents or lies at a bucket boundary."""
        record_run_ids = run_ids[records]
        record_doc_ids = doc_ids[records]
        starts = mark_run_starts(record_run_ids)
        is_shared = reduce_over_runs(
            np.minimum, record_doc_ids, starts
        ) != reduce_over_runs(np.maximum, record_doc_ids, starts)
        return records[is_shared | at_boundary[records]]

    def mark_duplicates(records: np.ndarray, digits: np.ndarray) -> np.ndarray:
        """Return a mask of the records whose ``digits`` also occur in the same run under a smaller ``doc_id``."""
        order, starts = multikey_quicksort(digits, mark_run_starts(run_ids[records]))
        sorted_doc_ids = doc_ids[records[order]]
        mask = np.zeros(len(records), bool)
        mask[order] = sorted_doc_ids > reduce_over_runs(
            np.minimum, sorted_doc_ids, starts
        )
        return mask

    prefixes = to_digits(
        extract_substrings(
            data, positions + anchor_offsets, layout.leading_bytes, layout.leading_bytes
        )
    )
    suffix_array, is_run_start = multikey_quicksort(prefixes)
    run_ids = np.empty_like(suffix_array)
    run_ids[suffix_array] = np.cumsum(is_run_start)
    at_boundary = (run_ids == 1) | (run_ids == run_ids.max())

    # Within a long repeat, entire records are identical, so one comparison resolves all their passages.
    records = filter_candidates(suffix_array)
    lengths = counts[records] + layout.passage_bytes - 1
    texts = to_digits(
        extract_substrings(data, positions[records], lengths, layout.record_bytes)
    )
    is_duplicate = mark_duplicates(
        records,
        np.vstack(
            [
                lengths.astype(np.uint64),
                anchor_offsets[records].astype(np.uint64),
                texts,
            ]
        ),
    )
    yield _build_match_batch(labels[records[is_duplicate]], 0, lengths[is_duplicate])

    # Identical passages start at the same distance from their anchor, so each distance is searched separately.
    records = filter_candidates(records[~is_duplicate])
    for distance in range(layout.reach):
        candidates = records[
            (anchor_offsets[records] >= distance)
            & (anchor_offsets[records] - distance < counts[records])
        ]
        offsets = anchor_offsets[candidates] - distance
        passages = extract_substrings(
            data,
            positions[candidates] + offsets,
            layout.passage_bytes,
            padded_width(layout.passage_bytes),
        )
        matched = mark_duplicates(candidates, to_digits(passages))
        unresolved = at_boundary[candidates] & ~matched
        if matched.any():
            yield _build_match_batch(
                labels[candidates[matched]], offsets[matched], layout.passage_bytes
            )
        if unresolved.any():
            contents = passages[unresolved, : layout.passage_bytes]
            yield _build_match_batch(
                labels[candidates[unresolved]],
                offsets[unresolved],
                layout.passage_bytes,
                contents,
            )


def _iter_records(
    batches: Iterable[pa.RecordBatch], layout: RecordLayout
) -> Iterator[_Records]:
    """Yield the records of all documents in batches of bounded size, regardless of document length."""
    for batch in slice_batches_by_size(batches, "text", _SLICE_BYTES):
        # Deduplicate on (doc_id, version): duplicate rows produce identical keys that no splitter can separate.
        doc_keys = np.column_stack(
            [batch["doc_id"].to_numpy(), batch["version"].to_numpy()]
        )
        doc_keys, unique_indices = np.unique(doc_keys, axis=0, return_index=True)
        data, offsets = flatten_bytes(batch["text"].take(unique_indices))
        n_passages = len(data) - layout.passage_bytes + 1
        data = np.append(data, np.zeros(layout.record_bytes, np.uint8))
        split_points = np.union1d(offsets, offsets - layout.passage_bytes + 1)
        pending = []
        for begin in range(0, n_passages, _SCAN_BYTES):
            end = min(begin + _SCAN_BYTES, n_passages)
            positions, labels = _split_anchored_runs(
                data, begin, end, split_points, layout.reach
            )
            rows = np.searchsorted(offsets, positions, "right") - 1
            labels["doc_id"], labels["version"] = doc_keys[rows, 0], doc_keys[rows, 1]
            labels["start"] = positions - offsets[rows]
            in_bounds = np.flatnonzero(
                positions + layout.passage_bytes <= offsets[rows + 1]
            )
            pending.append((positions[in_bounds], labels.take(in_bounds)))
            if (
                end == n_passages
                or sum(len(positions) for positions, _ in pending) >= _RECORDS_PER_BATCH
            ):
                yield _Records(
                    layout, data, *map(np.concatenate, zip(*pending, strict=True))
                )
                pending = []


def _split_anchored_runs(
    data: np.ndarray, begin: int, end: int, split_points: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group the passages starting in [``begin``, ``end``) into runs by anchor, also splitting at ``split_points``."""
    n_positions = end - begin + window_size - 1
    hashes = np.ndarray(n_positions, "<u8", data, begin, (1,)) * _HASH_MULTIPLIER
    minimizers = (hashes & ~_POSITION_MASK) | np.arange(n_positions, dtype=np.uint64)
    current_width = 1
    while current_width < window_size:
        step = min(current_width, window_size - current_width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        current_width += step
    is_run_start = mark_run_starts(minimizers)
    is_run_start[
        split_points[slice(*np.searchsorted(split_points, [begin, end]))] - begin
    ] = True
    starts = np.flatnonzero(is_run_start)
    labels = np.empty(len(starts), _LABEL_DTYPE)
    labels["lead"] = (minimizers[starts] & _POSITION_MASK).astype(np.int64) - starts
    labels["count"] = np.diff(starts, append=end - begin)
    return starts + begin, labels


def _pack_blocks(
    buckets: np.ndarray, labels: np.ndarray, texts: np.ndarray, compressed: bool
) -> pa.RecordBatch:
    """Serialize records into one block per run of equal values in ``buckets``."""
    boundaries = np.append(np.flatnonzero(mark_run_starts(buckets)), len(buckets))
    blocks = {
        "bucket": buckets[boundaries[:-1]].astype(np.int32),
        "n_records": np.diff(boundaries),
        "compressed": np.full(len(boundaries) - 1, compressed),
    }
    codec = pa.Codec("zstd", 1)
    for name, rows in (("labels", labels), ("texts", texts)):
        offsets = (boundaries * rows[:1].nbytes).astype(np.int32)
        raw = pa.Array.from_buffers(
            pa.binary(),
            len(boundaries) - 1,
            [None, *map(pa.py_buffer, (offsets, rows.ravel()))],
        )
        blocks[name] = (
            [codec.compress(block.as_buffer(), asbytes=True) for block in raw]
            if compressed
            else raw
        )
    return pa.record_batch(blocks)


def _unpack_blocks(
    blocks: pa.Table, layout: RecordLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a bucket into its record labels and concatenated texts, padded by one record width."""
    raw = blocks.filter(pc.invert(blocks["compressed"]))
    compressed = blocks.filter(blocks["compressed"])
    codec = pa.Codec("zstd")
    record_counts = compressed["n_records"].to_numpy()

    def iter_buffers(name: str, width: int) -> Iterator[np.ndarray | bytes]:
        yield flatten_bytes(raw[name].combine_chunks())[0]
        for block, n_records in zip(compressed[name], record_counts, strict=True):
            yield codec.decompress(block.as_buffer(), n_records * width, asbytes=True)

    texts = b"".join(
        [*iter_buffers("texts", layout.record_bytes), bytes(layout.record_bytes)]
    )
    return np.frombuffer(
        b"".join(iter_buffers("labels", _LABEL_DTYPE.itemsize)), _LABEL_DTYPE
    ), np.frombuffer(texts, np.uint8)


def _build_match_batch(
    labels: np.ndarray,
    offsets: np.ndarray | int,
    lengths: np.ndarray | int,
    passages: np.ndarray | None = None,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": labels["doc_id"].copy(),
            "version": labels["version"].copy(),
            "start": labels["start"] + offsets,
            "length": np.full(len(labels), lengths, np.int32),
            "passage": (
                pa.nulls(len(labels), pa.binary())
                if passages is None
                else _to_binary_array(passages)
            ),
        }
    )


def _to_binary_array(rows: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(rows.tobytes())]
    return pa.Array.from_buffers(pa.binary(rows.shape[1]), len(rows), buffers).cast(
        pa.binary()
    )
