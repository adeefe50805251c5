"""Trend features for every series in a panel.

All windows share the same partitioning and ordering, so the features need a single sort, and no
shuffle when the panel is already partitioned by series. Offsets count rows, not days.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, lag, weekday

from casetide.functions.growth import ZeroBase, doubling_time, percent_growth
from casetide.functions.numeric import clamp_min, nan_to_null
from casetide.keys import COUNTRY_KEYS, Keys, date_ordered_window

TREND_COLUMNS = (
    "daily_new_cases",
    "ma_7",
    "ma_14",
    "growth_rate",
    "case_acceleration",
    "doubling_time",
    "lag_1",
    "lag_7",
    "day_of_week",
)
FEATURE_SCHEMA = (
    "country string, date date, confirmed bigint, daily_new_cases double, ma_7 double, ma_14 double, "
    "growth_rate double, case_acceleration double, doubling_time double, lag_1 double, lag_7 double, "
    "day_of_week int"
)

# Number of preceding panel rows that a day's features depend on; acceleration has the longest lookback.
LOOKBACK_ROWS = 15


def with_trend_features(
    panel: DataFrame, keys: Keys = COUNTRY_KEYS, zero_base: ZeroBase = "null"
) -> DataFrame:
    """Add `TREND_COLUMNS` to a panel and drop each series' first 8 rows, which lack a full week of history."""
    trends = with_trends(with_daily_cases(panel, keys), keys, zero_base)
    return trends.filter(is_warmed_up()).select(*panel.columns, *TREND_COLUMNS)


def with_daily_cases(panel: DataFrame, keys: Keys = COUNTRY_KEYS) -> DataFrame:
    """Add ``daily_new_cases``, which is null on a series' first row and 0 where the total is revised downward."""
    delta = col("confirmed") - lag("confirmed").over(date_ordered_window(keys))
    daily = panel.withColumn("daily_new_cases", delta.cast("double"))
    return daily.withColumn("daily_new_cases", clamp_min(col("daily_new_cases"), 0.0))


def with_trends(
    daily: DataFrame, keys: Keys = COUNTRY_KEYS, zero_base: ZeroBase = "null"
) -> DataFrame:
    """Add the features derived from observed or forecast ``daily_new_cases`` to every row.

    ``growth_rate`` is the week-over-week percent change in the 7-day average, and
    ``case_acceleration`` is its change since the previous row. ``day_of_week`` is 0 on Mondays.
    """
    window = date_ordered_window(keys)
    averages = daily.withColumns(
        {
            "ma_7": avg("daily_new_cases").over(window.rowsBetween(-6, 0)),
            "ma_14": avg("daily_new_cases").over(window.rowsBetween(-13, 0)),
            "lag_1": lag("daily_new_cases", 1).over(window),
            "lag_7": lag("daily_new_cases", 7).over(window),
        }
    )
    lag_columns = {
        f"ma_7_back_{offset}": lag("ma_7", offset).over(window) for offset in (1, 7, 8)
    }
    growth = percent_growth(col("ma_7"), col("ma_7_back_7"), zero_base)
    previous_growth = percent_growth(col("ma_7_back_1"), col("ma_7_back_8"), zero_base)
    derived_columns = {
        "growth_rate": growth,
        "case_acceleration": nan_to_null(growth - previous_growth),
        "doubling_time": doubling_time(growth),
        "day_of_week": weekday("date"),
    }
    return (
        averages.withColumns(lag_columns)
        .withColumns(derived_columns)
        .drop(*lag_columns)
    )


def is_warmed_up() -> Column:
    """Return whether a row from `with_trends` is preceded by a full week of daily counts."""
    return col("lag_7").isNotNull()
