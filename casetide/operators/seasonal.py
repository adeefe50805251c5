"""Decompose daily cases into trend, weekly seasonality and remainder, and flag seasonally adjusted spikes.

Many locations under-report at weekends and catch up on one weekday. The resulting spike can be as large as an
outbreak, but it recurs weekly and so belongs to the seasonal component. Components are estimated with medians,
so an outbreak or backlog cannot mask itself by skewing the baseline.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expm1,
    greatest,
    lit,
    log1p,
    median,
    sort_array,
    sqrt,
)

from casetide.functions.numeric import round_for_comparison, clamp_min, sorted_median
from casetide.keys import COUNTRY_KEYS, Keys, date_ordered_window, series_window
from casetide.operators.alerts import SPIKE_THRESHOLD

# Converts a median absolute deviation (MAD) to a standard deviation for normally distributed data.
_MAD_SCALE_FACTOR = 1.4826


def with_decomposition(
    features: DataFrame,
    iterations: int = 3,
    half_window: int = 7,
    keys: Keys = COUNTRY_KEYS,
) -> DataFrame:
    """Add ``trend``, ``season`` and ``remainder``, which sum to ``ln(1 + daily_new_cases)``.

    Each iteration estimates the trend as the moving median of the deseasonalized values, over ``half_window``
    rows on either side, then the seasonal component as the median of the detrended values per weekday. All
    windows are partitioned within a series, so iterations add sorts but no shuffles.
    """
    if iterations < 1:
        raise ValueError("The decomposition needs at least one pass")
    trend_window = date_ordered_window(keys).rowsBetween(-half_window, half_window)
    weekday_window = series_window([*keys, "day_of_week"])
    log_cases = col("level")
    trend = col("trend")
    season = col("season")
    df = features.withColumns({"level": log1p("daily_new_cases"), "season": lit(0.0)})
    for _ in range(iterations):
        df = _with_moving_median(df, "trend", log_cases - season, trend_window)
        df = df.withColumn("season", median(log_cases - trend).over(weekday_window))
    return df.select(
        *features.columns,
        trend,
        season,
        (log_cases - trend - season).alias("remainder")
    )


def with_seasonal_alerts(
    decomposed: DataFrame, threshold: float = SPIKE_THRESHOLD, keys: Keys = COUNTRY_KEYS
) -> DataFrame:
    """Add ``expected_cases`` from the trend and seasonal components, the remainder's ``score`` and ``is_alert``.

    The score is a robust z-score based on the series' remainders for that weekday. The deviation is floored at
    the Poisson noise of the expected count, so a few cases in a low-count series do not trigger an alert.
    """
    mad = median(F.abs("remainder")).over(series_window([*keys, "day_of_week"]))
    df = decomposed.withColumn(
        "expected_cases", clamp_min(expm1(col("trend") + col("season")), 0.0)
    )
    scored = df.withColumn(
        "score", col("remainder") / robust_deviation(mad, col("expected_cases"))
    )
    return scored.withColumn("is_alert", round_for_comparison(col("score")) > threshold)


def robust_deviation(mad: Column, expected_cases: Column) -> Column:
    """Estimate a log count's standard deviation from its median absolute deviation, floored at Poisson noise."""
    return greatest(1 / sqrt(1 + expected_cases), _MAD_SCALE_FACTOR * mad)


def _with_moving_median(
    df: DataFrame, output_col: str, value: Column, window: WindowSpec
) -> DataFrame:
    """Add the moving median of ``value``. Spark's built-in median does not support sliding window frames."""
    collected = df.withColumn("frame", sort_array(collect_list(value).over(window)))
    return collected.withColumn(output_col, sorted_median(col("frame"))).drop("frame")
