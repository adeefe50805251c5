"""The latest state of all series: snapshot, rankings and summary metrics for the web page."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    format_string,
    inline_outer,
    lit,
    sort_array,
    struct,
    when,
)

from casetide.functions.calendar import to_utc
from casetide.functions.numeric import (
    round_for_comparison,
    finite_or_null,
    latest_non_null,
    round_half_even,
)
from casetide.functions.risk import (
    LABELS,
    PAGE_COLORS,
    label_color,
    label_counts,
    latest_label,
)
from casetide.keys import COUNTRY_KEYS, Keys
from casetide.operators.ordering import get_top_n, with_rank

SNAPSHOT_METRICS = ("confirmed", "daily_new_cases", "ma_7", "growth_rate", "risk_score")


def latest_snapshot(scored_df: DataFrame, keys: Keys = COUNTRY_KEYS) -> DataFrame:
    """Return the latest non-null value of each column, for every series with at least one score.

    Columns are aggregated independently, so today's average may be paired with an older score;
    ``score_date`` gives the date of that score.
    """
    date = col("date")
    snapshot_df = scored_df.groupBy(*keys).agg(
        *(latest_non_null(col(name), date).alias(name) for name in SNAPSHOT_METRICS),
        latest_label(col("risk_label"), date).alias("risk_label"),
        F.max(when(col("risk_score").isNotNull(), date)).alias("score_date"),
    )
    return snapshot_df.filter(col("score_date").isNotNull())


def risk_sort_order(keys: Keys = COUNTRY_KEYS) -> list[Column | str]:
    """Return the sort order for rankings: highest score first, with ties at 6 decimals broken by name."""
    return [-round_for_comparison(col("risk_score")), *keys]


def rank_by_risk(snapshot_df: DataFrame) -> DataFrame:
    """Add every country's ``rank`` among all countries."""
    ranked_df = with_rank(snapshot_df, risk_sort_order())
    return ranked_df.select(
        "country", "rank", *SNAPSHOT_METRICS, "risk_label", "score_date"
    )


def rank_provinces(snapshot_df: DataFrame) -> DataFrame:
    """Rank the locations of a snapshot within their countries."""
    ranked_df = with_rank(
        snapshot_df,
        risk_sort_order(["province"]),
        "rank_in_country",
        within=COUNTRY_KEYS,
    )
    return ranked_df.select(
        "country",
        "province",
        "rank_in_country",
        "ma_7",
        "growth_rate",
        "risk_score",
        "risk_label",
        "score_date",
    )


def build_leaderboard(snapshot_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` scores regardless of label, with the rank, colour and trend shown on the web page."""
    return _get_top_scores(snapshot_df, n).select(
        "rank",
        format_string("%02d", "rank").alias("rank_text"),
        *_output_columns(),
        label_color(col("risk_label"), PAGE_COLORS).alias("color"),
        coalesce(col("growth_rate") > 0, lit(False)).alias("rising"),
    )


def build_risk_summary(
    snapshot_df: DataFrame, total_alerts: int, generated_at: dt.datetime | None = None
) -> DataFrame:
    """Return one row with the country count per label, the ten highest risks and the all-time alert count.

    ``generated_at`` defaults to now and is output in UTC without a time zone.
    """
    generated_at_utc = to_utc(generated_at or dt.datetime.now(dt.timezone.utc))
    entries = collect_list(struct("rank", struct(*_output_columns()).alias("entry")))
    top_ten_df = _get_top_scores(snapshot_df, 10).agg(sort_array(entries)["entry"])
    counts_df = snapshot_df.agg(
        count("*").alias("total_countries"), *label_counts(col("risk_label"))
    )
    return counts_df.select(
        lit(generated_at_utc.isoformat()).alias("generated_at"),
        "*",
        top_ten_df.scalar().alias("top_10_high_risk"),
        lit(total_alerts).cast("bigint").alias("total_alerts"),
    )


def compare_weekly_label_counts(
    scored_df: DataFrame, keys: Keys = COUNTRY_KEYS
) -> DataFrame:
    """Count the series at each risk level on the latest date and one week earlier.

    Labels are forward-filled over days without a score.
    """
    label, date = col("risk_label"), col("date")
    as_of_df = scored_df.withColumn("as_of", scored_df.agg(F.max("date")).scalar())
    labels_df = as_of_df.groupBy(*keys).agg(
        F.max("as_of").alias("as_of"),
        latest_label(label, date).alias("now"),
        latest_label(when(date <= date_sub("as_of", 7), label), date).alias("week_ago"),
    )
    label_summaries = [
        struct(
            lit(name).alias("risk_label"),
            F.max("as_of").alias("as_of"),
            count_if(col("now") == name).alias("count_now"),
            count_if(col("week_ago") == name).alias("count_week_ago"),
        )
        for name in LABELS
    ]
    counts_df = labels_df.agg(array(*label_summaries).alias("cards")).select(
        inline_outer("cards")
    )
    return counts_df.withColumn("change", col("count_now") - col("count_week_ago"))


def _get_top_scores(snapshot_df: DataFrame, n: int) -> DataFrame:
    scores_df = snapshot_df.select(
        "country", "risk_score", "risk_label", "ma_7", "growth_rate"
    )
    return get_top_n(scores_df, [-col("risk_score"), "country"], n)


def _output_columns() -> list[Column | str]:
    """Return a country's columns, rounded to 2 decimals. Infinite growth becomes null, as JSON cannot encode it."""

    def round_metric(name: str) -> Column:
        return round_half_even(finite_or_null(col(name)), 2).alias(name)

    return [
        "country",
        round_metric("risk_score"),
        "risk_label",
        round_metric("ma_7"),
        round_metric("growth_rate"),
    ]
