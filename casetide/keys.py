"""Key columns that identify a time series, and window specs partitioned by them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec

Keys = Sequence[str]

COUNTRY_KEYS = ("country",)
LOCATION_KEYS = ("country", "province")
RELEASE_COUNTRY_KEYS = ("release_date", "country")
# Column holding the partition ID that `casetide.operators.lanes` assigned to each row.
PARTITION_KEY = "_lane"


def get_partition_keys(df: DataFrame) -> Keys:
    """Return `PARTITION_KEY` in a list if ``df`` has it. Adding it to grouping or window keys avoids a shuffle."""
    return [PARTITION_KEY] if PARTITION_KEY in df.columns else []


def series_window(keys: Keys = COUNTRY_KEYS) -> WindowSpec:
    """Return a window over all rows of a series. A series has one row per day, which bounds the partition size."""
    return Window.partitionBy(*keys)


def date_ordered_window(keys: Keys = COUNTRY_KEYS, date: str = "date") -> WindowSpec:
    """Return a window over a series, ordered by ascending date."""
    return series_window(keys).orderBy(date)


def preceding_rows_window(keys: Keys = COUNTRY_KEYS, date: str = "date") -> WindowSpec:
    """Return a window over the rows of a series before the current row."""
    return date_ordered_window(keys, date).rowsBetween(Window.unboundedPreceding, -1)


def cumulative_window(keys: Keys = COUNTRY_KEYS, date: str = "date") -> WindowSpec:
    """Return a window over the rows of a series up to and including the current row."""
    return date_ordered_window(keys, date).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
