"""Compute risk scores from growth, case level, acceleration and recency, each scaled across all series and days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    col,
    count,
    count_if,
    lag,
    last,
    lead,
    lit,
    try_element_at,
    when,
)

from casetide.functions.numeric import round_for_comparison
from casetide.functions.risk import (
    DEFAULT_RULE,
    RiskRule,
    merge_term_bounds,
    scaled_terms,
    scaled_trend_terms,
    term_bounds,
)
from casetide.keys import (
    COUNTRY_KEYS,
    Keys,
    preceding_rows_window,
    date_ordered_window,
    cumulative_window,
)


def extremes_subquery(features: DataFrame) -> Column:
    """Return the min/max bounds of all terms as a scalar subquery.

    The subquery reuses the outer query's shuffle, so the source is scanned only once.
    """
    return features.agg(term_bounds()).scalar()


def with_score(
    df: DataFrame, terms: dict[str, Column], rule: RiskRule = DEFAULT_RULE
) -> DataFrame:
    """Add ``risk_score`` and ``risk_label`` from the four scaled ``terms``."""
    scored = df.withColumn("risk_score", rule.score(terms))
    return scored.withColumn("risk_label", rule.label(col("risk_score")))


def with_risk(features: DataFrame, rule: RiskRule = DEFAULT_RULE) -> DataFrame:
    """Add ``risk_score`` (0 to 100) and ``risk_label``. Both are null if any term is missing."""
    with_bounds = features.withColumn("extremes", extremes_subquery(features))
    return with_score(with_bounds, scaled_terms(col("extremes")), rule).drop("extremes")


def with_risk_per_release(
    features: DataFrame, rule: RiskRule = DEFAULT_RULE
) -> DataFrame:
    """Add the same columns as `with_risk`, scaling each ``release_date`` independently.

    The bounds have one row per release date, so they are small enough to broadcast.
    """
    bounds = features.groupBy("release_date").agg(term_bounds().alias("extremes"))
    with_bounds = features.join(broadcast(bounds), "release_date")
    return with_score(with_bounds, scaled_terms(col("extremes")), rule).drop("extremes")


def compute_risk_contributions(
    features: DataFrame, keys: Keys = COUNTRY_KEYS, rule: RiskRule = DEFAULT_RULE
) -> DataFrame:
    """Compute each term's contribution to the score in points, with the largest contributor as ``main_driver``."""
    points = {
        name: 100 * weighted
        for name, weighted in rule.weigh(scaled_terms(col("extremes"))).items()
    }
    contributions = features.withColumn("extremes", extremes_subquery(features)).select(
        *keys,
        "date",
        *(value.alias(f"{name}_points") for name, value in points.items()),
    )
    rounded = array(*(round_for_comparison(col(f"{name}_points")) for name in points))
    main_driver = try_element_at(
        lit(list(points)), array_position(rounded, array_max(rounded)).cast("int")
    )
    total = sum(col(f"{name}_points") for name in points)
    return contributions.withColumn("main_driver", when(total.isNotNull(), main_driver))


def backfill_risk_scores(
    features: DataFrame, keys: Keys = COUNTRY_KEYS, rule: RiskRule = DEFAULT_RULE
) -> DataFrame:
    """Return each row's point-in-time score, as of its own date, alongside its current score."""
    return with_point_in_time_risk(features, rule).select(
        *keys, "date", "risk_score_then", "risk_label_then", "risk_score_now"
    )


def with_point_in_time_risk(
    features: DataFrame, rule: RiskRule = DEFAULT_RULE
) -> DataFrame:
    """Add ``risk_score_then`` and ``risk_label_then``, computed without lookahead, and ``risk_score_now``.

    All historical scores are computed at once from running min/max bounds. The bounds have one row per
    date, so they are small enough for an unpartitioned window and a broadcast join.
    """
    daily_bounds = features.groupBy("date").agg(term_bounds().alias("extremes"))
    bounds_col = col("extremes")
    running_window = Window.orderBy("date")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bounds = daily_bounds.withColumns(
        {
            "then": merge_term_bounds(bounds_col, running_window),
            "now": merge_term_bounds(bounds_col, full_window),
        }
    )
    scores = features.join(broadcast(bounds), "date").select(
        *features.columns,
        rule.score({**scaled_trend_terms(col("then")), "recency": lit(1.0)}).alias(
            "risk_score_then"
        ),
        rule.score(scaled_terms(col("now"))).alias("risk_score_now"),
    )
    return scores.withColumn("risk_label_then", rule.label(col("risk_score_then")))


def build_label_periods(scored: DataFrame, keys: Keys = COUNTRY_KEYS) -> DataFrame:
    """Collapse consecutive rows with the same risk label into periods. Runs of null labels also form periods."""
    label_changed = ~col("risk_label").eqNullSafe(
        lag("risk_label").over(date_ordered_window(keys))
    )
    numbered = scored.withColumn("changed", label_changed).withColumn(
        "period", count_if("changed").over(cumulative_window(keys))
    )
    periods = numbered.groupBy(*keys, "period", "risk_label").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        count("*").cast("int").alias("days"),
        F.max("risk_score").alias("peak_score"),
    )
    return periods.select(
        *keys,
        "start_date",
        "end_date",
        "days",
        "risk_label",
        last("risk_label", ignorenulls=True)
        .over(preceding_rows_window(keys, "start_date"))
        .alias("previous_label"),
        "peak_score",
        lead("start_date")
        .over(date_ordered_window(keys, "start_date"))
        .isNull()
        .alias("is_current"),
    )
