"""Export wide CSV files from the feed's current counts or from releases in the line archive."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    concat,
    concat_ws,
    count,
    first,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    translate,
    when,
)

from casetide.functions.csv_text import has_line_break
from casetide.operators.releases import ARCHIVE_FILE_KEYS
from casetide.storage.published import publish_files

# Number of lines per part file, each written by one task. Does not affect the data read back.
LINES_PER_FILE = 100_000

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# The mid-field quote makes any line with this prefix malformed.
_CORRUPT_LINE_MARKER = 'damaged"'
# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def publish_wide_csv(lines: DataFrame, folder: str) -> None:
    """Publish the output of `render_reports` as UTF-8 ``.csv`` files, each with a header row.

    The files are written directly under ``folder``, so the daily job can use it as input. They replace
    any files previously published there.
    """
    header = lines.filter(col("country").isNull()).select("line_text").coalesce(1)
    body = lines.filter(col("country").isNotNull())
    if body.isEmpty():
        text = header
    else:
        is_first_row = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0
        text = body.select(
            concat_ws("\n", when(is_first_row, header.first()[0]), "line_text").alias(
                "line_text"
            )
        )
    publish_files(
        lines.sparkSession,
        folder,
        ".csv",
        partial(_write_text, text),
        partial(_write_text, header),
    )


def restore_files(
    archive: DataFrame, folder: str, lines_per_file: int = LINES_PER_FILE
) -> None:
    """Restore archived lines to files under ``<folder>/release_date=yyyy-MM-dd/file=<file_id>``.

    Each file is split into parts of ``lines_per_file`` lines (see `casetide.sources.csv_files`) so that
    large files are written in parallel. The split does not affect the file name, line numbers or text
    read back.

    Reading the restored files accepts and rejects the same lines as validating the archive. To guarantee
    this, lines that cannot round-trip through a text file are prefixed with a marker that keeps them
    malformed. This applies to lines containing a line break, and to first lines that would be mistaken
    for a header because the real header is missing or a byte order mark is stripped on read.
    """
    file_keys = list(ARCHIVE_FILE_KEYS)
    text = col("line_text")
    sort_key = struct((col("line_no") != 1).alias("is_data"), "line_no")
    lines = archive.withColumn(
        "part", greatest(floor((col("line_no") - 1) / lines_per_file), lit(0))
    )
    file_window = Window.partitionBy(*file_keys).orderBy("part")
    parts = (
        lines.groupBy(*file_keys, "part")
        .agg(
            count("*").alias("size"),
            F.min(struct(sort_key.alias("place"), text)).alias("first"),
        )
        .withColumn("from_line", F.sum("size").over(file_window) - col("size") + 1)
        .withColumn("first", F.min("first").over(file_window))
    )
    first_text = col("first.line_text")
    header = _mark_corrupt_line(
        first_text, col("first.place.is_data") | first_text.startswith(_BYTE_ORDER_MARK)
    )
    headers = parts.select(
        *file_keys,
        "part",
        "from_line",
        col("first.place.line_no").alias("first_no"),
        header,
    )

    # Each part starts with the file's first line. That row also supplies from_line and first_no to the other rows.
    part_window = Window.partitionBy(*file_keys, "part").orderBy(
        asc_nulls_first("line_no")
    )
    rows = headers.unionByName(
        lines.select(*file_keys, "part", "line_no", _mark_corrupt_line(text)),
        allowMissingColumns=True,
    )
    enriched = rows.withColumns(
        {name: first(name).over(part_window) for name in ("from_line", "first_no")}
    )
    deduped = enriched.filter(
        ~col("line_no").eqNullSafe(col("first_no"))
    ).withColumnRenamed("file_id", "file")
    partition_cols = ["release_date", "file", "from_line"]
    _write_text(
        deduped.sortWithinPartitions(*partition_cols, "line_no").select(
            *partition_cols, "line_text"
        ),
        folder,
        *partition_cols,
    )


def _mark_corrupt_line(text: Column, is_false_header: Column | bool = False) -> Column:
    marked = concat(lit(_CORRUPT_LINE_MARKER), translate(text, "\r\n", "␍␊"))
    return (
        when(has_line_break(text) | is_false_header, marked)
        .otherwise(text)
        .alias("line_text")
    )


def _write_text(lines: DataFrame, folder: str, *partition_by: str) -> None:
    """Append one text file per task and partition, overriding the session's ``maxRecordsPerFile``."""
    lines.write.save(
        folder, "text", "append", list(partition_by), maxRecordsPerFile="0"
    )
