"""Helpers for building small test DataFrames and inputs."""

import datetime as dt
import itertools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from casetide.session import create_small_dataframe
from casetide.sources.tables import CSV_LINE_SCHEMA, REPORT_SCHEMA

FIRST_DAY = dt.date(2020, 1, 22)


def day(offset: int) -> dt.date:
    return FIRST_DAY + dt.timedelta(days=offset)


def moment(offset: int, hour: float = 20) -> dt.datetime:
    return dt.datetime.combine(day(offset), dt.time()) + dt.timedelta(hours=hour)


def totals(daily_counts: Iterable[int]) -> list[int]:
    """Return the cumulative sum of the daily counts, with a leading 0."""
    return list(itertools.accumulate(daily_counts, initial=0))


def make_panel(spark: SparkSession, series: Mapping[str, Iterable[int]]) -> DataFrame:
    rows = [
        (country, day(index), count)
        for country, counts in series.items()
        for index, count in enumerate(counts)
    ]
    return create_small_dataframe(
        spark, reversed(rows), "country string, date date, confirmed bigint"
    )


def make_sheet(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a wide table from (province, country, lat, lon, counts) tuples, with counts starting at `FIRST_DAY`."""
    date_columns = [
        f"d_{date.month}_{date.day}_{date:%y} bigint"
        for date in map(day, range(len(rows[0][-1])))
    ]
    schema = ", ".join(
        ["province string, country string, lat double, lon double", *date_columns]
    )
    return create_small_dataframe(
        spark, [(*location, *counts) for *location, counts in rows], schema
    )


def make_reports(
    spark: SparkSession, reports: Iterable[tuple], first_id: int = 0
) -> DataFrame:
    """Build reports with sequential ids from (country, province, day offset, count, published_at) tuples."""
    rows = [
        (report_id, country, province, day(offset), count, published_at)
        for report_id, (country, province, offset, count, published_at) in enumerate(
            reports, start=first_id
        )
    ]
    return create_small_dataframe(spark, rows, REPORT_SCHEMA)


def make_archive(
    spark: SparkSession, *files: Iterable[str], release: dt.date = FIRST_DAY
) -> DataFrame:
    rows = [
        (file_id, release, line_no, text)
        for file_id, lines in enumerate(files)
        for line_no, text in enumerate(lines, start=1)
    ]
    return create_small_dataframe(spark, rows, CSV_LINE_SCHEMA)


def make_csv_lines(series: Mapping[str, Sequence[int]]) -> list[str]:
    """Return the header and data lines of a wide CSV file whose series start at `FIRST_DAY`."""
    dates = [
        f"{date.month}/{date.day}/{date:%y}"
        for date in map(day, range(max(map(len, series.values()))))
    ]
    return [
        ",".join(map(str, [name, *cells]))
        for name, cells in {"Country/Region": dates, **series}.items()
    ]


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as plain tuples in ascending order."""
    selected_df = df.select(*(columns or df.columns))
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]
