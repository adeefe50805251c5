import os
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from casetide.llm import addressable_codes, queries, token_files, tokenizing
from casetide.llm.token_files import (
    TokenFile,
    read_manifest,
    read_token_files,
    write_token_files,
)
from casetide.llm.tokenizing import Encoder
from tests.llm.corpora import (
    frame,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"  \n\n\r\t\xa0\u2003\u3000\x85\x1caBé漢'7!.",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_path) -> Encoder:
    return Encoder(tokenizer_path)


def encode_all(encoder, texts):
    ids, end_offsets = encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    return [part.tolist() for part in np.split(ids, end_offsets)[:-1]]


@given(
    st.data(),
    st.lists(st.integers(1, 16), min_size=1, max_size=4).filter(
        lambda widths: sum(widths) <= 32
    ),
)
def test_addressable_codes_round_trip_for_any_range(data, widths):
    count = data.draw(st.sampled_from([0, 1, 7, 511, 512, 513, 3000]))
    rng = np.random.default_rng(count)
    values = (
        rng.integers(0, 1 << sum(widths), count) >> rng.integers(0, sum(widths), count)
    ).astype(np.uint32)
    sections = addressable_codes.encode(values, widths)
    start, stop = sorted(
        data.draw(st.tuples(st.integers(0, count), st.integers(0, count)))
    )
    decoded = addressable_codes.read(
        lambda name, begin, end: sections[name][begin:end], widths, start, stop
    )
    assert decoded.tolist() == values[start:stop].tolist()


def test_single_code_lookup_reads_few_bytes():
    values = np.arange(60_000, dtype=np.uint32)
    sections = addressable_codes.encode(values, [10, 3, 3])
    read_sizes = []

    def fetch(name, start, stop):
        read_sizes.append(stop - start)
        return sections[name][start:stop]

    assert addressable_codes.read(fetch, [10, 3, 3], 54_321, 54_322).tolist() == [
        54_321
    ]
    assert sum(read_sizes) < 150


def test_rejects_value_exceeding_bit_width():
    with pytest.raises(ValueError, match="does not fit"):
        addressable_codes.encode(np.array([256], np.uint32), [4, 4])


@settings(max_examples=2000, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join)
        | st.text(max_size=12),
        max_size=4,
    )
)
@example(["\n\n", "a\n\n<|endoftext|>\n\nb"])
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encode_all(encoder, texts) == [ids_of(text) for text in texts]


def test_word_cache_eviction_does_not_change_encoding(
    encoder, ids_of, rng, monkeypatch
):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 3000)
    for text in (prose(rng, 80) for _ in range(5)):
        assert encode_all(encoder, [text]) == [ids_of(text)]


def test_other_tokenizer_types_fall_back_to_full_text_encoding(rng):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [prose(rng, 50), "", "  ", "Two  Spaces"]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert encode_all(Encoder(path), texts) == [encoding.ids for encoding in expected]


def test_edge_cases_round_trip_with_sequential_and_random_access(
    spark, rng, tmp_path, tokenizer_path, ids_of
):
    rows = make_edge_case_rows(rng) + [
        (doc_id, prose(rng, 60)) for doc_id in rng.sample(range(500), 120)
    ]
    output_dir = str(tmp_path / "token files")
    write_token_files(
        with_conflicting_columns(frame(spark, rows)),
        output_dir,
        tokenizer_path,
        end_id=50256,
        file_tokens=2000,
    )
    # Simulate a partial file left behind by a failed task attempt.
    (tmp_path / "token files/data/000000-00000-lost.tokens").write_bytes(b"half a file")

    stored = read_token_files(spark, output_dir).orderBy("start").collect()
    assert Counter((row.doc_id, *row.ids) for row in stored) == Counter(
        (i, *ids_of(text), 50256) for i, text in rows
    )
    assert [row.doc_id for row in stored] == [
        None,
        None,
        *sorted(i for i, _ in rows if i is not None),
    ]
    assert [row.start for row in stored] == list(
        accumulate((len(row.ids) for row in stored[:-1]), initial=0)
    )

    all_tokens = [token for row in stored for token in row.ids]
    manifest = read_manifest(spark, output_dir).collect()
    assert len(manifest) > 5
    for entry in manifest:
        with TokenFile(f"{output_dir}/{entry.file}") as file:
            for position in (0, rng.randrange(len(file)), len(file) - 1):
                assert file[position] == all_tokens[entry.start + position]
            with pytest.raises(IndexError):
                file[len(file)]
    with pytest.raises(FileExistsError):
        write_token_files(frame(spark, rows), output_dir, tokenizer_path)


def test_task_retry_does_not_lose_or_duplicate_tokens(
    spark, rng, tmp_path, tokenizer_path, ids_of, monkeypatch
):
    write_file = token_files._write_file

    def write_then_fail_first_attempt(*args):
        sizes = write_file(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError("stopped by the test")
        return sizes

    monkeypatch.setattr(token_files, "_write_file", write_then_fail_first_attempt)
    rows = [(doc_id, prose(rng, 60)) for doc_id in range(50)]
    write_token_files(
        frame(spark, rows), str(tmp_path), tokenizer_path, file_tokens=1000
    )
    stored = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [(row.doc_id, *row.ids) for row in stored] == [
        (doc_id, *ids_of(text), 0) for doc_id, text in rows
    ]
    assert (
        len(list(tmp_path.glob("data/*/*.tokens")))
        > read_manifest(spark, str(tmp_path)).count()
    )


def test_empty_table(spark, tmp_path):
    assert queries.export_tokens(frame(spark, []), str(tmp_path)).count() == 0


def test_query_matches_reference_tokenizer(spark, small_data, ids_of):
    expected, offset = [], 0
    for doc in (
        pq.read_table(f"{small_data}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array([*ids_of(doc["text"]), 0], "<u4")
        expected.append((doc["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert (
        sorted(map(tuple, queries.token_files(spark, small_data).collect())) == expected
    )
