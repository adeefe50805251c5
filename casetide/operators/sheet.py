"""Operators for the typed wide sheet, with one row per location and one cumulative case column per day."""

import datetime as dt
import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json, lit

from casetide.keys import COUNTRY_KEYS, Keys
from casetide.operators.panel import BLOCK_DAYS, has_country, sum_wide_rows

LOCATION_COLUMNS = ("province", "country", "lat", "lon")

_DATE_COLUMN_PATTERN = re.compile(r"d_([0-9]{1,2})_([0-9]{1,2})_([0-9]{2})")
_EPOCH = dt.date(1970, 1, 1)


def parse_date_columns(sheet_df: DataFrame) -> dict[str, dt.date]:
    """Map each count column, named ``d_M_D_YY``, to its date, in date order.

    Raises ``ValueError`` for a column that is neither a date nor one of `LOCATION_COLUMNS`, since
    skipping it could silently lose a day.
    """
    dates = {
        name: _parse_column_date(name)
        for name in sheet_df.columns
        if name not in LOCATION_COLUMNS
    }
    if len(set(dates.values())) < len(dates):
        raise ValueError("Two columns of the sheet stand for the same date")
    return dict(sorted(dates.items(), key=lambda item: item[1]))


def counts_array(sheet_df: DataFrame) -> Column:
    """Return a row's counts as one array column, in date order."""
    return expr(
        f"cast(array({', '.join(parse_date_columns(sheet_df))}) as array<bigint>)"
    )


def filter_rows_with_country(sheet_df: DataFrame) -> DataFrame:
    """Keep the rows that have a country, adding any missing optional location columns as nulls."""
    optional_types = {"province": "string", "lat": "double", "lon": "double"}
    missing = {
        name: lit(None).cast(dtype)
        for name, dtype in optional_types.items()
        if name not in sheet_df.columns
    }
    return (sheet_df.withColumns(missing) if missing else sheet_df).filter(
        has_country()
    )


def sheet_to_panel(sheet_df: DataFrame, keys: Keys = COUNTRY_KEYS) -> DataFrame:
    """Sum the sheet per country or location and unpivot it to one row per date column.

    Empty cells count as 0, and duplicate rows are all included in the sum.
    """
    blocks: dict[int, list[int | None]] = {}
    for slot, date in enumerate(parse_date_columns(sheet_df).values(), start=1):
        block_number, day_offset = divmod((date - _EPOCH).days, BLOCK_DAYS)
        blocks.setdefault(block_number, [None] * BLOCK_DAYS)[day_offset] = slot
    blocks_json = json.dumps(
        [
            {"number": block_number, "slots": slots}
            for block_number, slots in blocks.items()
        ]
    )
    wide_df = filter_rows_with_country(sheet_df).select(
        *keys,
        counts_array(sheet_df).alias("cells"),
        from_json(
            lit(blocks_json), "array<struct<number: int, slots: array<int>>>"
        ).alias("blocks"),
    )
    return sum_wide_rows(wide_df, keys)


def _parse_column_date(name: str) -> dt.date:
    match = _DATE_COLUMN_PATTERN.fullmatch(name)
    if match is None:
        raise ValueError(f"Column {name!r} is not named as a date, d_M_D_YY")
    month, day, year = map(int, match.groups())
    try:
        return dt.date(2000 + year, month, day)
    except ValueError as error:
        raise ValueError(f"Column {name!r} names an impossible date") from error
