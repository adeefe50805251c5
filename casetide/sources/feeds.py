"""Streaming sources for reports and notices, and chronological replay of stored feeds."""

import bisect
import datetime as dt
import itertools
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, to_date, when

from casetide.session import configured, get_shuffle_partitions
from casetide.sources.tables import NOTICE_SCHEMA, REPORT_SCHEMA
from casetide.storage.encoding import plain_encoding_options
from casetide.storage.files import Folder
from casetide.storage.scratch import new_unique_dir

_MIN_ROWS_PER_FILE = 50_000
_MAX_OPEN_FILES = 4


class _Span(NamedTuple):
    first: dt.date
    last: dt.date
    rows: int


def stream_reports(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream reports from Parquet files arriving anywhere under ``inbox``."""
    return spark.readStream.schema(REPORT_SCHEMA).parquet(
        inbox, recursiveFileLookup=True
    )


def read_delivered_reports(spark: SparkSession, inbox: str) -> DataFrame:
    """Read all reports delivered to ``inbox`` so far; the batch equivalent of `stream_reports`."""
    return spark.read.schema(REPORT_SCHEMA).parquet(inbox, recursiveFileLookup=True)


def stream_notices(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream notices from Parquet files arriving anywhere under ``inbox``."""
    return spark.readStream.schema(NOTICE_SCHEMA).parquet(
        inbox, recursiveFileLookup=True
    )


def split_by_time(
    feed: DataFrame, time_col: str, num_slices: int
) -> dict[str, DataFrame]:
    """Split a feed on day boundaries into ``num_slices`` slices of roughly equal size, oldest first.

    Every row belongs to exactly one slice; ``time_col`` must not contain nulls. Fewer slices are returned
    only if the feed has fewer distinct days. The slices and their names are deterministic, so a restarted
    job can tell which ones it has already processed.
    """
    return {
        f"{span.first}..{span.last} ({span.rows} rows)": feed.filter(
            to_date(time_col).between(span.first, span.last)
        )
        for span in _spans(feed, time_col, num_slices)
    }


def replay(
    feed: DataFrame, time_col: str, inbox: str, deliveries: int = 3
) -> Iterator[dt.date]:
    """Replay a stored feed into ``inbox``, using the same slices as `split_by_time`.

    All slices are staged in a single write and then moved one at a time, so ``inbox`` must be on the same
    file system as the shared scratch directory. Yields each slice's last date after moving it, so that a
    stream can catch up.
    """
    spark = feed.sparkSession
    spans = _spans(feed, time_col, deliveries)
    if not spans:
        return
    staging_dir = Folder(spark, new_unique_dir(spark, "replay"))
    event_date = to_date(time_col)
    slice_end_date = coalesce(
        *(when(event_date <= span.last, span.last) for span in spans)
    )
    rows_per_file = max(
        _MIN_ROWS_PER_FILE, spans[0].rows // get_shuffle_partitions(spark)
    )
    writer = feed.withColumn("up_to", slice_end_date).write.option(
        "maxRecordsPerFile", rows_per_file
    )
    # A task skips sorting by the partition column as long as its number of open files stays below this limit.
    with configured(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)}
    ):
        writer.options(**plain_encoding_options(feed)).parquet(
            staging_dir.path, partitionBy="up_to"
        )
    for span in spans:
        staging_dir.move(f"up_to={span.last}", Folder(spark, inbox))
        yield span.last


def _spans(feed: DataFrame, time_col: str, num_slices: int) -> list[_Span]:
    """Compute date ranges with roughly equal row counts, collecting only one count per day to the driver."""
    daily_counts = sorted(feed.groupBy(to_date(time_col)).count().collect())
    spans = []
    for remaining_slices in range(min(num_slices, len(daily_counts)), 0, -1):
        running_totals = list(
            itertools.accumulate(row_count for _, row_count in daily_counts)
        )
        end_index = min(
            bisect.bisect_left(running_totals, running_totals[-1] / remaining_slices),
            len(daily_counts) - remaining_slices,
        )
        spans.append(
            _Span(
                daily_counts[0][0],
                daily_counts[end_index][0],
                running_totals[end_index],
            )
        )
        daily_counts = daily_counts[end_index + 1 :]
    return spans
