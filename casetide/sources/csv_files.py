"""Readers that load directories of CSV files as text lines with source file metadata.

A large file may be stored as part files, ``<file>/from_line=<n>/<any name>``, so that tasks can write it
in parallel. Every part except the first starts with a copy of the file's first line, followed by line ``n``.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    when,
    xxhash64,
)

# A line's source file, the offset of its input split, and an ID that is consecutive within the split.
LINE_ID_COLUMNS = ("path", "split_start", "row_id")

_RELEASE_PATH_PATTERN = r".*/release_date=([0-9-]+)/"
_PART_PATH_PATTERN = r"/from_line=([0-9]+)/[^/]*\z"


def read_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all files under ``input_dir`` as one row per line, with `LINE_ID_COLUMNS` and ``line_text``."""
    return with_row_ids(
        _with_file_metadata(spark.read.text(input_dir, recursiveFileLookup=True))
    )


def stream_release_text(
    spark: SparkSession, inbox: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of files as they arrive under ``<inbox>/release_date=yyyy-MM-dd/``.

    Each micro-batch contains whole files. Apply `with_row_ids` to it to get the columns that `read_text` returns.
    """
    reader = spark.readStream.option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    text_df = _with_file_metadata(reader.text(f"{inbox}/release_date=*"))
    return text_df.withColumn(
        "release_date", regexp_extract("path", _RELEASE_PATH_PATTERN, 1).cast("date")
    )


def with_row_ids(text_df: DataFrame) -> DataFrame:
    """Add ``row_id`` to lines in read order. IDs are consistent only within one query or one cached DataFrame."""
    return text_df.withColumn("row_id", monotonically_increasing_id())


def extract_headers(text_df: DataFrame, containing: str) -> DataFrame:
    """Return each ``path`` with its first line as ``header``, or null if that line lacks the substring ``containing``.

    Non-matching lines aggregate into one group per file, so this needs only a scan and a very small shuffle.
    """
    header = when(col("line_text").contains(containing), col("line_text")).alias(
        "header"
    )
    groups = (
        text_df.filter(col("split_start") == 0)
        .groupBy("path", header)
        .agg(F.min("row_id").alias("first_id"))
    )
    return groups.groupBy("path").agg(min_by("header", "first_id").alias("header"))


def count_lines(text_df: DataFrame, keep_separate: Column) -> DataFrame:
    """Group and count the lines of each split by their non-ID columns; lines matching ``keep_separate`` stay ungrouped.

    Each group has its ``file``, its count in ``lines``, the ``line_no`` of its first line, and ``is_copy``,
    which is true if that line is the copy of line 1 in a later part file. Line numbers are derived from row
    IDs and the sizes of the preceding splits, so only the aggregates are shuffled and a large file is never
    moved into a single partition.
    """
    split_keys = ["path", "split_start"]
    value_cols = [name for name in text_df.columns if name not in LINE_ID_COLUMNS]
    groups = text_df.groupBy(
        *split_keys, *value_cols, when(keep_separate, col("row_id"))
    ).agg(F.min("row_id").alias("first_id"), count("*").alias("lines"))
    split_sizes = text_df.groupBy(*split_keys).agg(
        F.min("row_id").alias("split_id"), count("*").alias("size")
    )
    lines_before = F.sum("size").over(
        Window.partitionBy("path").orderBy("split_start")
    ) - col("size")
    split_offsets = split_sizes.select(
        *split_keys, (lines_before - col("split_id")).alias("shift")
    )

    line_index = col("first_id") + col("shift")
    from_line = coalesce(
        regexp_extract("path", _PART_PATH_PATTERN, 1).try_cast("bigint"), lit(1)
    )
    return groups.join(split_offsets, split_keys).select(
        regexp_replace("path", _PART_PATH_PATTERN, "").alias("file"),
        when(line_index == 0, 1)
        .otherwise(greatest(from_line, lit(2)) + line_index - 1)
        .alias("line_no"),
        *value_cols,
        "lines",
        ((line_index == 0) & (from_line > 1)).alias("is_copy"),
    )


def fingerprint(spark: SparkSession, input_dir: str) -> str:
    """Return a fingerprint that changes whenever a file under ``input_dir`` is added, removed or rewritten."""
    files = spark.read.load(input_dir, format="binaryFile", recursiveFileLookup=True)
    num_files, digest = files.agg(
        count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{num_files}:{digest}"


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("path", metadata={}),
        col("_metadata.file_block_start").alias("split_start", metadata={}),
        col("value").alias("line_text"),
    )
