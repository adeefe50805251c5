"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length codes with random access.

Each value is split into chunks, least significant bits first. Level 0 holds the first chunk of every value,
level 1 the second chunk of those that need one, and so on. Every level but the last has a continuation
bitmap, and the number of set bits before a position (its rank) is that value's position in the next level.
Ranks are sampled every `RANK_BITS` bits, so a rank query is one lookup plus a popcount of at most 64 bytes.
"""

from collections.abc import Callable, Sequence

import numpy as np

RANK_BITS = 512
MAX_CHUNK_BITS = 16

# Returns the bytes from ``start`` to ``stop`` of the named section.
Fetch = Callable[[str, int, int], bytes]


def encode(values: np.ndarray, widths: Sequence[int]) -> dict[str, bytes]:
    """Encode ``values`` in chunks of ``widths`` bits as ``chunks<level>``, ``more<level>`` and ``ranks<level>``."""
    if not all(1 <= width <= MAX_CHUNK_BITS for width in widths):
        raise ValueError(f"A chunk has 1 to {MAX_CHUNK_BITS} bits")
    if int(values.max(initial=0)).bit_length() > sum(widths):
        raise ValueError(f"A value does not fit into {sum(widths)} bits")
    sections = {}
    for level, width in enumerate(widths):
        sections[f"chunks{level}"] = _pack_chunks(values & ((1 << width) - 1), width)
        if level < len(widths) - 1:
            values = values >> width
            has_more = values != 0
            block_counts = np.add.reduceat(
                has_more, np.arange(0, len(has_more), RANK_BITS), dtype=np.uint32
            )
            sections[f"more{level}"] = np.packbits(
                has_more, bitorder="little"
            ).tobytes()
            sections[f"ranks{level}"] = (
                (np.cumsum(block_counts) - block_counts).astype("<u4").tobytes()
            )
            values = values.compress(has_more)
    return sections


def read(
    fetch: Fetch, widths: Sequence[int], start: int, stop: int, level: int = 0
) -> np.ndarray:
    """Decode the values from ``start`` to ``stop``, fetching only their chunks and one rank block per level."""
    if start >= stop:
        return np.empty(0, np.uint32)
    values = _unpack_chunks(fetch, f"chunks{level}", widths[level], start, stop)
    if level < len(widths) - 1:
        block, bit_offset = divmod(start, RANK_BITS)
        bitmap = np.frombuffer(
            fetch(f"more{level}", block * RANK_BITS // 8, (stop + 7) // 8), np.uint8
        )
        bits = np.unpackbits(bitmap, bitorder="little").view(bool)
        rank = int.from_bytes(
            fetch(f"ranks{level}", 4 * block, 4 * block + 4), "little"
        ) + int(bits[:bit_offset].sum())
        continued_indices = np.flatnonzero(bits[bit_offset : bit_offset + stop - start])
        values[continued_indices] |= (
            read(fetch, widths, rank, rank + len(continued_indices), level + 1)
            << widths[level]
        )
    return values


def _pack_chunks(chunks: np.ndarray, width: int) -> bytes:
    """Bit-pack the chunks, least significant bit first, in rows of eight, which fill exactly ``width`` bytes."""
    rows = np.pad(chunks, (0, -len(chunks) % 8)).reshape(-1, 8)
    packed = np.zeros((len(rows), width), np.uint8)
    for column in range(8):
        first_byte, shift = divmod(column * width, 8)
        shifted = rows[:, column].astype(np.uint32) << shift
        for byte in range((shift + width + 7) // 8):
            packed[:, first_byte + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.tobytes()


def _unpack_chunks(
    fetch: Fetch, section: str, width: int, start: int, stop: int
) -> np.ndarray:
    """Unpack chunks ``start`` to ``stop``. Every eighth chunk has the same bit offset, at a ``width``-byte stride."""
    first_byte, bit_offset = divmod(start * width, 8)
    data = fetch(section, first_byte, (stop * width + 7) // 8) + bytes(3)
    chunks = np.empty(stop - start, np.uint32)
    for column in range(min(8, len(chunks))):
        byte, shift = divmod(bit_offset + column * width, 8)
        chunks[column::8] = (
            np.ndarray(len(chunks[column::8]), "<u4", data, byte, (width,)) >> shift
        )
    return chunks & ((1 << width) - 1)
