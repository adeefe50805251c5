"""Read and write a tokenized corpus as binary files that support random access to individual token ids.

A folder contains ``data/*/*.tokens`` and ``manifest``, a Parquet table with each file's name, starting token
offset, and document and token counts. Each task attempt writes to unique file names, and Spark commits only
the manifest rows of the successful attempt, so orphaned files from a lost executor are never read.

Each file consists of `MAGIC`, a four-byte header length, a JSON header, and the sections indexed by that
header: the levels of `casetide.llm.addressable_codes` and the per-document arrays ``doc_ids``, ``has_id``
and ``ends``. All numbers are little-endian.
"""

import json
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, xxhash64

from casetide.llm import addressable_codes
from casetide.llm.arrays import slice_batches_by_size, limit_arrow_batch_size
from casetide.llm.text import utf8_bytes
from casetide.llm.tokenizing import Encoder
from casetide.operators.ordering import with_running_total
from casetide.storage.files import Folder
from casetide.storage.scratch import materialize, scratch_scope

MAGIC = b"CTDAC001"
TOKENS_PER_FILE = 2_000_000

_FILES_SCHEMA = (
    "file string, part bigint, number bigint, n_documents bigint, n_tokens bigint"
)
_MANIFEST_SCHEMA = "file string, start bigint, n_documents bigint, n_tokens bigint"
_TEXT_BYTES_PER_BATCH = 1 << 20
_TASKS_PER_FOLDER = 16


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    chunk_bits: Sequence[int] = (10, 3),
    file_tokens: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize the documents and write them in ascending ``doc_id`` order, each terminated by ``end_id``.

    ``folder`` must be new and on a file system accessible to both Spark and PyArrow. ``chunk_bits``
    sets the bit widths of the first levels; a final level holds any remaining bits the vocabulary needs.
    The writer rolls over to a new file shortly after reaching ``file_tokens`` and never splits a document.
    Each task buffers one file in memory, so increase ``file_tokens`` if executor memory allows.

    A null or empty text is written as just ``end_id``. Rows are not deduplicated. Null ``doc_id`` values
    sort first, and rows with the same ``doc_id`` are ordered by a hash of their text. Empty input
    produces an empty manifest.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if "manifest" in target.names() and target.names("manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    encoder = Encoder(tokenizer_path)
    widths = _compute_level_widths(chunk_bits, max(encoder.largest_id, end_id))
    broadcast_encoder = spark.sparkContext.broadcast(_PickledByValue(encoder))
    address = target.address

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex
        for file_index, documents in enumerate(
            _tokenize_batches(batches, broadcast_encoder.value, end_id, file_tokens)
        ):
            name = f"data/{partition_id // _TASKS_PER_FOLDER:05d}/{partition_id:06d}-{file_index:05d}-{attempt_id}.tokens"
            counts = _write_file(f"{address}/{name}", documents, widths)
            pa.default_memory_pool().release_unused()
            yield pa.RecordBatch.from_pylist(
                [{"file": name, "part": partition_id, "number": file_index, **counts}]
            )

    sort_keys = ["doc_id", xxhash64("text")]
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        utf8_bytes(make_valid_utf8("text")).alias("text"),
    )
    written = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _FILES_SCHEMA)
    )
    with scratch_scope(spark), limit_arrow_batch_size(spark):
        files = with_running_total(
            materialize(written, "token-files"),
            ["part", "number"],
            col("n_tokens"),
            "end",
        )
        start = (col("end") - col("n_tokens")).alias("start")
        files.select("file", start, "n_documents", "n_tokens").write.parquet(
            f"{address}/manifest", mode="append"
        )
    broadcast_encoder.unpersist()


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per ``file`` with its corpus-wide token offset ``start``, ``n_documents`` and ``n_tokens``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Return one row per document with its ``doc_id``, corpus-wide token offset ``start`` and token ``ids``.

    ``ids`` is an array, or packed little-endian unsigned 32-bit integers if ``as_bytes`` is true.
    """
    address = Folder(spark, folder).address

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with TokenFile(f"{address}/{entry['file']}") as file:
                doc_ids, offsets = file.documents()
                values = file.read(0, len(file)).astype("<u4", copy=False)
            if as_bytes:
                buffers = [
                    None,
                    pa.py_buffer((4 * offsets).astype(np.int32)),
                    pa.py_buffer(values),
                ]
                token_ids = pa.Array.from_buffers(pa.binary(), len(doc_ids), buffers)
            else:
                token_ids = pa.ListArray.from_arrays(
                    offsets.astype(np.int32), values.view(np.int32)
                )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": entry["start"] + offsets[:-1],
                    "ids": token_ids,
                }
            )

    manifest = read_manifest(spark, folder)
    # The manifest is tiny, so without repartitioning Spark would read all the files in a single task.
    n_partitions = max(-(-manifest.count() // 8), spark.sparkContext.defaultParallelism)
    schema = (
        f"doc_id bigint, start bigint, ids {'binary' if as_bytes else 'array<int>'}"
    )
    return manifest.repartition(n_partitions, "file").mapInArrow(read_partition, schema)


class TokenFile:
    """Random-access token file reader for training data loaders, using range reads. Use as a context manager."""

    def __init__(self, address: str):
        filesystem, path = _locate(address)
        self._source = filesystem.open_input_file(path)
        if self._source.read(len(MAGIC)) != MAGIC:
            self._source.close()
            raise ValueError(f"{address} is not a token file")
        self._header = json.loads(
            self._source.read(int.from_bytes(self._source.read(4), "little"))
        )
        self._body = self._source.tell()

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *_) -> None:
        self._source.close()

    def __len__(self) -> int:
        return self._header["n_tokens"]

    def __getitem__(self, position: int) -> int:
        return int(self.read(position, position + 1)[0])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in [``start``, ``stop``), with positions relative to this file."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"The file has {len(self)} tokens")
        return addressable_codes.read(
            self._fetch, self._header["widths"], int(start), int(stop)
        )

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and token offsets: each document's start, followed by the end of the last."""
        count = self._header["n_documents"]
        doc_ids, ends = (
            np.frombuffer(self._fetch(name, 0, 8 * count), "<i8")
            for name in ("doc_ids", "ends")
        )
        return pa.array(
            doc_ids, mask=~np.frombuffer(self._fetch("has_id", 0, count), bool)
        ), np.append(0, ends)

    def _fetch(self, section: str, start: int, stop: int) -> bytes:
        return self._source.read_at(
            stop - start, self._body + self._header["sections"][section] + start
        )


class _PickledByValue:
    """Wrapper that serializes a value with cloudpickle and unpickles to the value itself.

    A plain broadcast pickles the class by reference, and executors may not be able to import it.
    """

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (self._pickled,)


def _compute_level_widths(chunk_bits: Sequence[int], max_token_id: int) -> list[int]:
    widths = list(chunk_bits)
    while (remaining_bits := max_token_id.bit_length() - sum(widths)) > 0:
        widths.append(min(remaining_bits, addressable_codes.MAX_CHUNK_BITS))
    return widths


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int, file_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize the documents and yield one (``doc_id``, ``ids``) batch per output file."""
    pending, n_tokens = [], 0
    for batch in slice_batches_by_size(
        batches, "text", min(_TEXT_BYTES_PER_BATCH, file_tokens)
    ):
        token_ids, ends = encoder.encode(batch["text"])
        token_ids = token_ids.astype(
            np.result_type(token_ids, np.min_scalar_type(end_id), np.uint16), copy=False
        )
        offsets = np.append(0, ends) + np.arange(len(ends) + 1)
        terminated_ids = pa.LargeListArray.from_arrays(
            offsets, np.insert(token_ids, ends, end_id)
        )
        pending.append(
            pa.record_batch({"doc_id": batch["doc_id"], "ids": terminated_ids})
        )
        n_tokens += offsets[-1]
        if n_tokens >= file_tokens:
            yield pa.concat_batches(pending)
            pending, n_tokens = [], 0
    if pending:
        yield pa.concat_batches(pending)


def _write_file(
    address: str, documents: pa.RecordBatch, widths: Sequence[int]
) -> dict[str, int]:
    """Write one token file and return its document and token counts."""
    doc_ids = documents["doc_id"]
    token_ids = documents["ids"]
    sections = {
        "doc_ids": doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes(),
        "ends": token_ids.offsets.to_numpy()[1:].astype("<i8").tobytes(),
        "has_id": doc_ids.is_valid().to_numpy(zero_copy_only=False).tobytes(),
        **addressable_codes.encode(token_ids.values.to_numpy(), widths),
    }
    counts = {"n_documents": len(token_ids), "n_tokens": len(token_ids.values)}
    section_offsets = dict(
        zip(sections, accumulate(map(len, sections.values()), initial=0), strict=False)
    )
    header = json.dumps(
        {**counts, "widths": widths, "sections": section_offsets}
    ).encode()
    filesystem, path = _locate(address)
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(path) as sink:
        sink.writelines(
            [MAGIC, len(header).to_bytes(4, "little"), header, *sections.values()]
        )
    return counts


def _locate(address: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    if address.startswith("file:") or "://" not in address:
        return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", address)
    return fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", address))
