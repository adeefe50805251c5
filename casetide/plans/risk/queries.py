"""Queries for risk scores, their history and the rankings derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from casetide.keys import LOCATION_KEYS
from casetide.operators import risk, snapshot
from casetide.operators.features import with_trend_features
from casetide.operators.ordering import get_top_n
from casetide.operators.panel import events_to_panel
from casetide.operators.skill import evaluate_warning_skill
from casetide.plans.inputs import (
    load_sheet_features,
    load_sheet_panel,
    load_sheet_scores,
    load_sheet_snapshot,
)
from casetide.sources.tables import read_table


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a risk score from 0 to 100 and a Low, Medium or High label for every country and day."""
    return load_sheet_scores(spark, data_dir).select(
        "country", "date", "risk_score", "risk_label"
    )


def risk_scores_infinite_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk scores, treating growth from a week with zero cases as infinite instead of null.

    A single infinite value flattens the growth term of all other rows, so no country can be labelled High.
    """
    scored = risk.with_risk(
        with_trend_features(load_sheet_panel(spark, data_dir), zero_base="inf")
    )
    return scored.select(
        "country",
        "date",
        "growth_rate",
        "case_acceleration",
        "doubling_time",
        "risk_score",
        "risk_label",
    )


def risk_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break each risk score down into its growth, case level, acceleration and recency contributions."""
    return risk.compute_risk_contributions(load_sheet_features(spark, data_dir))


def risk_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill point-in-time risk scores, as a run on each past day would have computed them."""
    return risk.backfill_risk_scores(load_sheet_features(spark, data_dir))


def risk_score_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well each day's point-in-time score predicted a spike within 7 to 14 days."""
    return evaluate_warning_skill(load_sheet_features(spark, data_dir))


def risk_label_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each country's risk history into periods with the same label."""
    return risk.build_label_periods(load_sheet_scores(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored country's latest known counts, growth, score and label."""
    return load_sheet_snapshot(spark, data_dir)


def risk_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten countries with the highest current risk, as listed on the web page."""
    return snapshot.build_leaderboard(latest_snapshot(spark, data_dir))


def risk_count_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current number of countries at each risk level with the previous week's."""
    return snapshot.compare_weekly_label_counts(load_sheet_scores(spark, data_dir))


def province_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each province as a separate time series and rank it within its country."""
    return snapshot.rank_provinces(
        snapshot.latest_snapshot(
            load_sheet_scores(spark, data_dir, LOCATION_KEYS), LOCATION_KEYS
        )
    )


def order_risk_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply risk scoring to daily order counts instead of cases, and return the ten highest-scoring nations."""
    orders, customers, nations = (
        read_table(spark, data_dir, name) for name in ("orders", "customer", "nation")
    )
    # Pre-aggregate to one row per customer and day so that high-volume customers do not skew the join.
    customer_counts = orders.groupBy(
        "o_custkey", to_date("o_orderdate").alias("date")
    ).count()
    with_customers = customer_counts.join(
        customers, col("o_custkey") == col("c_custkey")
    )
    nation_counts = with_customers.groupBy("c_nationkey", "date").agg(
        F.sum("count").alias("orders")
    )
    with_nations = nation_counts.join(nations, col("c_nationkey") == col("n_nationkey"))
    panel = events_to_panel(
        with_nations.withColumnRenamed("n_name", "country"), col("date"), col("orders")
    )
    latest_scores = snapshot.latest_snapshot(risk.with_risk(with_trend_features(panel)))
    top_nations = get_top_n(latest_scores, snapshot.risk_sort_order(), 10)
    return top_nations.select(
        "rank", "country", "risk_score", "risk_label", "ma_7", "growth_rate"
    )
