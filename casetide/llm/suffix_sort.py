"""Multikey quicksort (Bentley and Sedgewick, 1997) for byte strings, using eight-byte digits."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from casetide.llm.arrays import concat_ranges

DIGIT_BYTES = 8


def padded_width(n_bytes: int) -> int:
    """Round ``n_bytes`` up to a multiple of `DIGIT_BYTES`."""
    return -(-n_bytes // DIGIT_BYTES) * DIGIT_BYTES


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int, width: int
) -> np.ndarray:
    """Return one row per substring, zero-padded to ``width`` bytes.

    ``data`` must contain at least ``width`` bytes from each start offset.
    """
    rows = sliding_window_view(data, width)[starts]
    rows *= np.tri(width + 1, width, -1, np.uint8).take(lengths, axis=0)
    return rows


def to_digits(rows: np.ndarray) -> np.ndarray:
    """Convert rows of bytes to integers, indexed as ``digits[depth, row]``, that preserve lexicographic order."""
    return rows.view(">u8").T.astype(np.uint64, order="C")


def multikey_quicksort(
    digits: np.ndarray, starts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of ``digits[depth, string]`` and a mask of where each run of equal strings starts.

    Each range is partitioned three ways around one digit of a pivot. The less-than and greater-than
    partitions are split again at the same depth and the equal partition at the next, so common prefixes
    are never compared twice. All unsorted ranges are processed in one vectorized step. If the ``starts``
    mask is given, each range it marks is sorted independently.
    """
    n_digits, n_strings = digits.shape
    order = np.arange(n_strings)
    starts = order == 0 if starts is None else starts.copy()
    begin = np.flatnonzero(starts)
    size = np.diff(begin, append=n_strings)
    depth = np.zeros_like(begin)
    flat_digits = digits.ravel()
    rng = np.random.default_rng(0)
    while len(unsorted := np.flatnonzero((size > 1) & (depth < n_digits))):
        begin, size, depth = begin[unsorted], size[unsorted], depth[unsorted]
        offsets = np.cumsum(size) - size
        string_ids = order[concat_ranges(begin, size)]
        keys = flat_digits[string_ids + np.repeat(depth * n_strings, size)]
        a, b, c = (
            keys[offsets + (size * fraction).astype(np.int64)]
            for fraction in (rng.random(3) + range(3)) / 3
        )
        pivots = np.repeat(np.clip(a, np.minimum(b, c), np.maximum(b, c)), size)
        partitions = []
        for mask, depth_increment in (
            (keys < pivots, 0),
            (keys == pivots, 1),
            (keys > pivots, 0),
        ):
            count = np.add.reduceat(mask, offsets, dtype=np.int64)
            order[concat_ranges(begin, count)] = string_ids[np.flatnonzero(mask)]
            starts[begin[count > 0]] = True
            partitions.append((begin, count, depth + depth_increment))
            begin = begin + count
        begin, size, depth = map(np.concatenate, zip(*partitions, strict=True))
    return order, starts
