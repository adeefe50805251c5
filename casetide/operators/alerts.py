"""Spike detection: find days on which a series' 7-day average is far above its own baseline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from casetide.functions.numeric import round_for_comparison, round_half_even
from casetide.keys import COUNTRY_KEYS, Keys, preceding_rows_window, series_window
from casetide.operators.ordering import get_top_n

# Z-score above which a day counts as a spike.
SPIKE_THRESHOLD = 2.5

# Fallback risk labels for a day with no score, and for input with no risk_label column.
UNSCORED_DAY_LABEL = "nan"
NEVER_SCORED_LABEL = "Unknown"


def z_score(value: Column, mean: Column, stddev: Column) -> Column:
    """Return the z-score of ``value``, or null if the standard deviation is 0."""
    return try_divide(value - mean, stddev)


def with_z_scores(features_df: DataFrame, keys: Keys = COUNTRY_KEYS) -> DataFrame:
    """Add ``mean_ma_7``, ``std_ma_7`` and ``z_score``, computed over the whole series including future rows.

    Window aggregation applies Welford's algorithm row by row, so a constant series has a standard
    deviation of exactly 0 and a null z-score.
    """
    window = series_window(keys)
    stats_df = features_df.withColumns(
        {
            "mean_ma_7": avg("ma_7").over(window),
            "std_ma_7": stddev_samp("ma_7").over(window),
        }
    )
    return stats_df.withColumn(
        "z_score", z_score(col("ma_7"), col("mean_ma_7"), col("std_ma_7"))
    )


def spike_days(
    features_df: DataFrame,
    threshold: float = SPIKE_THRESHOLD,
    keys: Keys = COUNTRY_KEYS,
) -> DataFrame:
    """Return the rows of `with_z_scores` whose unrounded z-score is strictly above the threshold."""
    return with_z_scores(features_df, keys).filter(col("z_score") > threshold)


def spike_alerts(
    features_df: DataFrame,
    threshold: float = SPIKE_THRESHOLD,
    keys: Keys = COUNTRY_KEYS,
) -> DataFrame:
    """Return one alert per spike day in the output format: string date, rounded metrics and risk label."""
    is_scored = "risk_label" in features_df.columns
    risk_label = (
        coalesce("risk_label", lit(UNSCORED_DAY_LABEL))
        if is_scored
        else lit(NEVER_SCORED_LABEL)
    )
    return spike_days(features_df, threshold, keys).select(
        *keys,
        col("date").cast("string"),
        round_half_even(col("ma_7"), 1).alias("ma_7"),
        round_half_even(col("z_score"), 2).alias("z_score"),
        risk_label.alias("risk_label"),
    )


def preview_alerts(
    alerts_df: DataFrame, limit: int = 5, keys: Keys = COUNTRY_KEYS
) -> DataFrame:
    """Return the first ``limit`` alerts by series and date, for a quick look at a run."""
    return get_top_n(alerts_df, [*keys, "date"], limit, "position")


def get_strongest_alerts(
    alerts_df: DataFrame, limit: int = 5, keys: Keys = COUNTRY_KEYS
) -> DataFrame:
    """Return the top ``limit`` alerts by z-score, keeping at most one per series (the latest on ties)."""
    row_number = F.row_number().over(
        series_window(keys).orderBy(desc("z_score"), desc("date"))
    )
    strongest_df = (
        alerts_df.withColumn("place", row_number)
        .filter(col("place") == 1)
        .drop("place")
    )
    return get_top_n(strongest_df, [-col("z_score"), *keys], limit)


def detect_expanding_window_spikes(
    features_df: DataFrame,
    threshold: float = SPIKE_THRESHOLD,
    keys: Keys = COUNTRY_KEYS,
) -> DataFrame:
    """Detect spikes against each series' preceding rows only, so that later data never changes an alert."""
    return filter_above_baseline(
        with_expanding_baseline(features_df.select(*keys, "date", "ma_7"), keys),
        threshold,
    )


def with_expanding_baseline(
    features_df: DataFrame, keys: Keys = COUNTRY_KEYS
) -> DataFrame:
    """Add the row count and the mean and standard deviation of ``ma_7`` over the preceding rows of the series."""
    preceding_window = preceding_rows_window(keys)
    return features_df.select(
        "*",
        count("*").over(preceding_window).alias("baseline_rows"),
        avg("ma_7").over(preceding_window).alias("baseline_mean"),
        stddev_samp("ma_7").over(preceding_window).alias("baseline_std"),
    )


def baseline_z_score() -> Column:
    """Return the z-score of ``ma_7`` against ``baseline_mean`` and ``baseline_std``."""
    return z_score(col("ma_7"), col("baseline_mean"), col("baseline_std"))


def filter_above_baseline(df: DataFrame, threshold: float) -> DataFrame:
    """Add ``z_score`` from `baseline_z_score` and keep the rows where it exceeds the threshold."""
    return df.withColumn("z_score", baseline_z_score()).filter(
        round_for_comparison(col("z_score")) > threshold
    )


def compute_sigma_clipped_baselines(
    features_df: DataFrame,
    threshold: float = SPIKE_THRESHOLD,
    keys: Keys = COUNTRY_KEYS,
) -> DataFrame:
    """Compute each series' mean and standard deviation after iteratively removing spikes until none remain.

    Only the highest values are clipped, so the retained rows are always a prefix of the sorted series.
    A cumulative window computes the statistics of every prefix, and one fold from the highest value down
    replays all clipping passes. The data is scanned once, regardless of the number of passes.
    """
    cumulative_window = (
        series_window(keys)
        .orderBy("ma_7")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_stats = struct(
        count("*").over(cumulative_window).alias("days"),
        col("ma_7").alias("highest"),
        avg("ma_7").over(cumulative_window).alias("mean"),
        stddev_samp("ma_7").over(cumulative_window).alias("std"),
    )
    candidates_df = (
        features_df.select(*keys, prefix_stats.alias("candidate"))
        .groupBy(*keys)
        .agg(sort_array(collect_list("candidate"), asc=False).alias("candidates"))
    )

    def build_state(baseline: Column, passes: Column, converged: bool) -> Column:
        return struct(
            baseline.alias("baseline"),
            passes.alias("passes"),
            lit(converged).alias("settled"),
        )

    def update_state(acc: Column, candidate: Column) -> Column:
        def is_spike(baseline: Column) -> Column:
            return (
                round_for_comparison(
                    z_score(candidate["highest"], baseline["mean"], baseline["std"])
                )
                > threshold
            )

        is_clipped_in_current_pass = (acc["passes"] > 0) & is_spike(acc["baseline"])
        return (
            when(acc["settled"] | is_clipped_in_current_pass, acc)
            .when(is_spike(candidate), build_state(candidate, acc["passes"] + 1, False))
            .otherwise(build_state(candidate, acc["passes"], True))
        )

    unclipped_stats = col("candidates")[0]
    clipped_df = candidates_df.withColumn(
        "walk",
        aggregate(
            "candidates", build_state(unclipped_stats, lit(0), False), update_state
        ),
    )
    return clipped_df.select(
        *keys,
        col("walk.passes").alias("rounds"),
        col("walk.baseline.days").alias("kept_days"),
        (unclipped_stats["days"] - col("walk.baseline.days")).alias("spike_days"),
        col("walk.baseline.mean").alias("baseline_mean"),
        col("walk.baseline.std").alias("baseline_std"),
    )
