"""Batch tokenization with the tokenizers library, deduplicating words so each is encoded only once."""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from casetide.llm.arrays import flatten_bytes

REMEMBERED_BYTES = 20 << 20

_WORDS_PER_CALL = 500

# Byte classes as bit flags. A visible byte is one that cannot start a UTF-8 whitespace character.
_LETTER = 1
_NO_LETTER = 2
_BLANK = 4
_BREAK = 8
_VISIBLE = 16
_BYTE_CLASS_PATTERNS = {
    _LETTER: rb"[A-Za-z]",
    _NO_LETTER: rb"[^A-Za-z\x80-\xff]",
    _BLANK: rb"[ \t\r\n]",
    _BREAK: rb"[\t\r\n]",
    _VISIBLE: rb"[^\x00-\x20\xc2\xe1\xe2\xe3]",
}
_BYTE_CLASS_TABLE = bytes(
    sum(
        bit
        for bit, pattern in _BYTE_CLASS_PATTERNS.items()
        if re.match(pattern, bytes([byte]))
    )
    for byte in range(256)
)


class Encoder:
    """A tokenizer that adds no special tokens and can be broadcast, so executors do not need its file.

    A byte-level tokenizer encodes each word independently. Texts are therefore split at guaranteed word
    boundaries, and the token ids of recurring words are cached, up to `REMEMBERED_BYTES`. This yields the same
    ids as encoding the full text, many times faster. Other tokenizer types receive the texts unsplit.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._goes_by_words = _goes_by_words(config)
        self._added = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._token_bytes = np.zeros(self.largest_id + 1, np.int32)
        for token, token_id in vocabulary.items():
            self._token_bytes[token_id] = len(self._added.get(token_id, token))
        self._words = pa.chunked_array([], pa.binary())
        self._ids = pa.array(
            [], pa.list_(pa.from_numpy_dtype(np.min_scalar_type(self.largest_id)))
        )
        self._recurred = np.empty(0, bool)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` (valid UTF-8, non-null) and each text's end offset."""
        if self._goes_by_words:
            data, offsets = flatten_bytes(texts)
            boundaries = self._cuts(data.tobytes(), offsets)
            buffers = [
                None,
                pa.py_buffer(boundaries.astype(np.int32)),
                pa.py_buffer(data),
            ]
            words = pa.Array.from_buffers(
                pa.binary(), len(boundaries) - 1, buffers
            ).dictionary_encode()
            ids = self._ids_of(words.dictionary).take(words.indices)
            end_indices = np.searchsorted(boundaries, offsets[1:])
        else:
            encodings = self._tokenizer.encode_batch_fast(
                _to_string_list(texts), add_special_tokens=False
            )
            ids = pa.array([encoding.ids for encoding in encodings], self._ids.type)
            end_indices = slice(1, None)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[end_indices]

    def _cuts(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of guaranteed word boundaries.

        These fall at the start of a text, at the last whitespace of a run, and after a line break or a run of letters.
        """
        byte_classes = np.frombuffer(data.translate(_BYTE_CLASS_TABLE), np.uint8)

        def is_transition(before: int, after: int) -> np.ndarray:
            return (byte_classes[:-1] & before != 0) & (byte_classes[1:] & after != 0)

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_transition(_LETTER, _NO_LETTER) | is_transition(
            _BREAK, _VISIBLE
        )
        is_boundary[:-2] |= is_transition(_BLANK, _VISIBLE)
        # Do not split whitespace at the end of a text or before an added token, or split an added token itself.
        is_boundary[offsets - 1] = False
        for token in self._added.values():
            start = -1
            while (start := data.find(token, start + 1)) >= 0:
                is_boundary[max(start - 1, 0) : start + len(token)] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each of the distinct ``words``, tokenizing and caching any cache misses."""
        while self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            self._forget_rare_words()
        # Build the hash table on the requested words and probe it with the cache, which is the larger side.
        request_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        self._recurred |= request_indices >= 0
        cache_indices = np.full(len(words), -1)
        cache_indices[request_indices[request_indices >= 0]] = np.flatnonzero(
            request_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        if len(misses):
            batches = (
                misses.slice(start, _WORDS_PER_CALL)
                for start in range(0, len(misses), _WORDS_PER_CALL)
            )
            self._ids = pa.concat_arrays([self._ids, *map(self._tokenize, batches)])
            self._words = pa.chunked_array([*self._words.chunks, misses])
            self._recurred = np.append(self._recurred, np.zeros(len(misses), bool))
        return self._ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Encode the words in one call, then split the ids per word using each token's byte length."""
        batch = [_to_string_list(words)]
        (encoding,) = self._tokenizer.encode_batch_fast(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids = pa.array(encoding.ids, self._ids.type.value_type)
        offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids.to_numpy()]),
            flatten_bytes(words)[1],
            "right",
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def _forget_rare_words(self) -> None:
        """Evict words that have had no cache hit since they were inserted or since the last eviction."""
        self._words, self._ids = self._words.filter(self._recurred), self._ids.filter(
            self._recurred
        )
        self._recurred = np.zeros(len(self._ids), bool)


def _to_string_list(texts: pa.Array) -> list[str]:
    return texts.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()


def _goes_by_words(config: dict) -> bool:
    """Check that the tokenizer uses standard byte-level pre-tokenization and its tokens map exactly to input bytes."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        )
    )
