"""Views of the trend features, for charts and for profiling the data behind the risk score."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    greatest,
    inline_outer,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    struct,
    try_divide,
)

from casetide.functions.risk import label_counts
from casetide.keys import COUNTRY_KEYS, Keys, date_ordered_window, series_window
from casetide.operators.alerts import SPIKE_THRESHOLD, with_z_scores

SPARKLINE_POINTS = 30
RISK_MEASURES = (
    "daily_new_cases",
    "ma_7",
    "growth_rate",
    "case_acceleration",
    "doubling_time",
    "risk_score",
)
PERCENTILES = (1, 10, 25, 50, 75, 90, 99)


def get_last_n_rows(df: DataFrame, n: int, keys: Keys = COUNTRY_KEYS) -> DataFrame:
    """Return the last ``n`` rows of each series with their ``position`` among them, oldest first.

    Numbering in ascending order reuses the sort order of the feature windows.
    """
    window = date_ordered_window(keys)
    row_count = count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    position = row_number().over(window) - greatest(row_count - n, lit(0))
    return df.withColumn("position", position.cast("int")).filter(col("position") > 0)


def build_sparklines(
    features_df: DataFrame, n_points: int = SPARKLINE_POINTS, keys: Keys = COUNTRY_KEYS
) -> DataFrame:
    """Return each series' latest 7-day averages as a percentage of their own peak; null if they are all 0."""
    height_pct = 100 * try_divide("ma_7", F.max("ma_7").over(series_window(keys)))
    return get_last_n_rows(features_df, n_points, keys).select(
        *keys, "date", "position", "ma_7", height_pct.alias("height_pct")
    )


def compute_weekday_profile(
    features_df: DataFrame, keys: Keys = COUNTRY_KEYS
) -> DataFrame:
    """Compute the mean new cases per weekday, and their ratio to the series' overall mean."""
    weekday_totals_df = features_df.groupBy(*keys, "day_of_week").agg(
        count("*").alias("days"),
        count_if(col("daily_new_cases") == 0).alias("zero_days"),
        F.sum("daily_new_cases").alias("cases"),
    )
    window = series_window(keys)
    mean = col("cases") / col("days")
    overall_mean = F.sum("cases").over(window) / F.sum("days").over(window)
    profile_df = weekday_totals_df.withColumns(
        {"mean_new_cases": mean, "weekday_factor": try_divide(mean, overall_mean)}
    )
    return profile_df.drop("cases")


def compute_world_totals(
    scored_df: DataFrame, threshold: float = SPIKE_THRESHOLD
) -> DataFrame:
    """Sum the cases of all countries per date, and count the countries at each risk level and on alert."""
    return (
        with_z_scores(scored_df)
        .groupBy("date")
        .agg(
            count("*").alias("countries"),
            *(
                F.sum(name).alias(name)
                for name in ("confirmed", "daily_new_cases", "ma_7", "ma_14")
            ),
            *label_counts(col("risk_label")),
            count_if(col("risk_label").isNull()).alias("unscored_count"),
            count_if(col("z_score") > threshold).alias("alerts"),
        )
    )


def compute_quantiles(
    scored_df: DataFrame,
    measures: Sequence[str] = RISK_MEASURES,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 4000,
) -> DataFrame:
    """Estimate percentiles of several columns from mergeable sketches, with a rank error of at most ``1/accuracy``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = [
        struct(
            lit(name).alias("measure"),
            count(name).alias("value_count"),
            percentile_approx(name, probabilities, accuracy).alias("estimates"),
        )
        for name in measures
    ]
    per_measure_df = scored_df.agg(array(*summaries).alias("summaries")).select(
        inline_outer("summaries")
    )
    exploded_df = per_measure_df.select(
        "*", posexplode(lit(list(percentiles))).alias("index", "percentile")
    )
    return exploded_df.select(
        "measure",
        "percentile",
        "value_count",
        get("estimates", col("index")).alias("estimate"),
    )
