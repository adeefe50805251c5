"""Pre-aggregate features into the inputs of the current risk score, to avoid rescanning history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from casetide.functions.numeric import latest_non_null
from casetide.functions.risk import (
    DEFAULT_RULE,
    RiskRule,
    merge_term_bounds,
    scaled_terms,
    term_bounds,
)
from casetide.operators.risk import with_score
from casetide.storage.scratch import materialize

DIGEST_SCHEMA = (
    "country string, period int, extremes struct<growth_low: double, growth_high: double, level_low: double, "
    "level_high: double, acceleration_low: double, acceleration_high: double, date_low: date, date_high: date>, "
    "shown struct<confirmed: bigint, daily_new_cases: double, ma_7: double, growth_rate: double>, "
    "scorable struct<date: date, ma_7: double, growth_rate: double, case_acceleration: double>"
)

_DISPLAY_COLUMNS = ("confirmed", "daily_new_cases", "ma_7", "growth_rate")
_SCORING_COLUMNS = ("date", "ma_7", "growth_rate", "case_acceleration")


def digest(features: DataFrame, period: Column, *extra_aggs: Column) -> DataFrame:
    """Aggregate the risk term bounds, latest values and last scorable day per country and ``period``."""
    date = col("date")
    # A non-null acceleration implies that all other score terms are present.
    scorable_date = when(col("case_acceleration").isNotNull(), date)
    return (
        features.withColumn("period", period)
        .groupBy("country", "period")
        .agg(
            term_bounds().alias("extremes"),
            struct(
                *(
                    latest_non_null(col(name), date).alias(name)
                    for name in _DISPLAY_COLUMNS
                )
            ).alias("shown"),
            struct(
                *(max_by(name, scorable_date).alias(name) for name in _SCORING_COLUMNS)
            ).alias("scorable"),
            *extra_aggs,
        )
    )


def build_country_digests(features: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Materialize one `digest` per country, including any ``extra_aggs``.

    The snapshot, its rankings and the summary all share this single scan of the features.
    """
    return materialize(digest(features, lit(0), *extra_aggs), "digests")


def merge_digests(digests: DataFrame) -> DataFrame:
    """Merge all periods of each country into a single `digest` with ``period`` 0."""
    latest = (
        latest_non_null(col("shown")[name], col("period")).alias(name)
        for name in _DISPLAY_COLUMNS
    )
    return digests.groupBy("country").agg(
        lit(0).alias("period"),
        merge_term_bounds(col("extremes")).alias("extremes"),
        struct(*latest).alias("shown"),
        F.max("scorable").alias("scorable"),
    )


def build_snapshot_from_digests(
    digests: DataFrame, rule: RiskRule = DEFAULT_RULE
) -> DataFrame:
    """Build the risk snapshot from ``digests``, equivalent to `latest_snapshot` on all the scored features."""
    bounds = col("extremes")
    global_bounds = digests.agg(merge_term_bounds(bounds)).scalar()
    merged = merge_digests(digests)
    scorable = merged.select(
        "country", "shown", "scorable.*", global_bounds.alias("extremes")
    ).dropna(subset="date")
    scored = with_score(scorable, scaled_terms(bounds), rule)
    return scored.select(
        "country",
        "shown.*",
        "risk_score",
        "risk_label",
        col("date").alias("score_date"),
    )
