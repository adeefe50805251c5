"""Helpers for tasks that process Arrow batches with NumPy."""

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from casetide.session import configured

BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that ends each Arrow batch sent to Python at the row that reaches `BATCH_BYTES`.

    Spark's default batches of text take tens of megabytes, and a task holds several copies off-heap.
    """
    return configured(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def slice_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of ``column``, not counting each slice's first row."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        starts = np.flatnonzero(mark_run_starts(end_offsets // max_bytes))
        for start, size in zip(
            starts, np.diff(starts, append=batch.num_rows), strict=True
        ):
            yield batch.slice(start, size)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values``, which must be non-null, and their start offsets plus the end."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first row and every row that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def reduce_over_runs(
    reduction: np.ufunc, values: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Return, for each row, the ``reduction`` of the values in its run; ``is_start`` comes from `mark_run_starts`."""
    start_indices = np.flatnonzero(is_start)
    return np.repeat(
        reduction.reduceat(values, start_indices),
        np.diff(start_indices, append=len(values)),
    )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for every pair of start and size."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )
