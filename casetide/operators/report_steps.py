"""Compute daily deltas per country and the latest count per location in a single pass over each partition.

With a location's reports sorted by date and precedence, each report's delta is its difference from the previous
one. A day's deltas sum to the change implied by its latest report, so duplicates and superseded reports do not
need to be removed first.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from casetide.keys import LOCATION_KEYS
from casetide.operators.reports import CURRENT_REPORT_COLUMNS
from casetide.session import register_pickle_by_value

register_pickle_by_value(__name__)

_DELTA_SCHEMA = (
    "country string, province string, report_date date, confirmed bigint, "
    "days array<struct<date: date, change: bigint>>"
)
_LOCATION_SORT_COLUMNS = ("report_date", "published_at", "report_id", "confirmed")


def compute_report_deltas(partitioned_reports: DataFrame) -> DataFrame:
    """Compute latest counts and daily deltas from valid reports partitioned by location with `BalancedPartitioner`.

    Rows with a ``report_date`` hold a location's latest count. Rows with ``days`` hold one partition's daily
    deltas for a country, so a country has at most one entry per partition and day regardless of its location count.
    A report with a null ``published_at`` is prior state: it is the baseline for later reports and emits no delta.
    """
    return partitioned_reports.select(*CURRENT_REPORT_COLUMNS).mapInArrow(
        _compute_partition_deltas, _DELTA_SCHEMA
    )


def _compute_partition_deltas(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if not (non_empty_batches := [batch for batch in batches if len(batch)]):
        return
    reports = pa.Table.from_batches(non_empty_batches).combine_chunks()
    codes = {
        name: reports[name].combine_chunks().dictionary_encode("encode").indices
        for name in LOCATION_KEYS
    }
    sort_keys = pa.table(
        codes | {name: reports[name] for name in _LOCATION_SORT_COLUMNS}
    )
    order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    ).to_numpy()
    country, province, confirmed = (
        sort_keys[name].to_numpy()[order] for name in (*LOCATION_KEYS, "confirmed")
    )
    starts = _find_run_starts(country, province)
    deltas = np.diff(confirmed, prepend=0)
    deltas[starts] = confirmed[starts]
    latest = reports.select([*LOCATION_KEYS, "report_date", "confirmed"]).take(
        order[np.r_[starts[1:], len(order)] - 1]
    )

    is_new = reports["published_at"].is_valid().to_numpy()[order]
    dates = reports["report_date"].cast(pa.int32()).to_numpy()[order]
    country_codes, daily_deltas = _sum_deltas_by_country(
        country[is_new], dates[is_new], deltas[is_new]
    )
    names = reports["country"].take(order[np.searchsorted(country, country_codes)])
    result = pa.concat_tables(
        [latest, pa.table({"country": names, "days": daily_deltas})],
        promote_options="default",
    )
    yield from result.to_batches()


def _sum_deltas_by_country(
    country: np.ndarray, dates: np.ndarray, deltas: np.ndarray
) -> tuple[np.ndarray, pa.ListArray]:
    """Return the distinct country codes and, for each, a list of dates with their summed deltas."""
    order = np.argsort((country.astype(np.int64) << 32) + dates, kind="stable")
    day_starts = _find_run_starts(country[order], dates[order])
    changes = np.add.reduceat(deltas[order], day_starts)
    if (
        np.abs(np.add.reduceat(deltas[order], day_starts, dtype=float) - changes)
        > 2.0**63
    ).any():
        raise OverflowError("A country's change in one day does not fit into 64 bits")
    country = country[order[day_starts]]
    dates = dates[order[day_starts]]
    days = pa.StructArray.from_arrays(
        [pa.array(dates).cast(pa.date32()), pa.array(changes)], ["date", "change"]
    )
    country_starts = _find_run_starts(country)
    return country[country_starts], pa.ListArray.from_arrays(
        np.r_[country_starts, len(days)].astype(np.int32), days
    )


def _find_run_starts(*keys: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_start)
