"""Tests for the physical plan properties that the queries rely on to scale."""

import re

import pytest

from casetide.operators import digest
from casetide.operators.sharding import BROADCAST_BYTES_CONFIG_KEY
from casetide.plans.catalog import discover_queries
from casetide.storage.scratch import materialize

QUERIES = discover_queries()


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def static_plans(configure):
    configure({"spark.sql.adaptive.enabled": "false"})


@pytest.mark.parametrize(
    "query",
    [
        "trend_features",
        "risk_scores",
        "spike_alerts",
        "risk_label_periods",
        "alert_episodes",
        "alert_lead_time",
        "robust_spike_baseline",
        "seasonal_anomalies",
        "trend_sparkline",
        "weekday_reporting_profile",
        "panel_profile",
    ],
)
def test_series_queries_scan_once_and_shuffle_only_packed_blocks(
    spark, awkward_data, static_plans, query
):
    plan = get_executed_plan(QUERIES[query](spark, awkward_data))
    assert plan.count("FileScan") == 1
    assert len(re.findall(r"- Exchange hashpartitioning", plan)) == 2
    assert not re.search("Join|Cartesian|Python|Arrow", plan)


@pytest.mark.parametrize(
    "query",
    ["trend_features", "trend_z_scores", "expanding_spike_alerts", "trend_sparkline"],
)
def test_series_window_functions_share_one_sort(
    spark, awkward_data, static_plans, query
):
    assert get_executed_plan(QUERIES[query](spark, awkward_data)).count(" Sort [") == 1


@pytest.mark.parametrize(
    "query",
    ["spike_contributors", "series_quality_audit", "hotspot_map", "release_changes"],
)
def test_tables_above_size_threshold_are_not_broadcast(
    spark, awkward_data, static_plans, configure, query
):
    configure({BROADCAST_BYTES_CONFIG_KEY: "100"})
    assert not re.search(
        "Broadcast|Cartesian", get_executed_plan(QUERIES[query](spark, awkward_data))
    )


@pytest.mark.parametrize(
    "query",
    ["latest_snapshot", "risk_leaderboard", "risk_summary_export", "hotspot_map"],
)
def test_snapshot_queries_scan_and_sort_panel_once(
    spark, awkward_data, static_plans, monkeypatch, query
):
    materialized_plans = []

    def materialize_spy(df, name):
        materialized_plans.append(get_executed_plan(df))
        return materialize(df, name)

    monkeypatch.setattr(digest, "materialize", materialize_spy)
    assert "Window" not in get_executed_plan(QUERIES[query](spark, awkward_data))
    (plan,) = materialized_plans
    assert (plan.count("FileScan"), plan.count(" Sort ["), plan.count("Exchange")) == (
        1,
        1,
        2,
    )
    assert not re.search("Join|Cartesian|Python|Arrow|Subquery", plan)


@pytest.mark.parametrize(
    ("query", "shuffles"), [("monotone_panel_repair", 2), ("trend_change_points", 3)]
)
def test_series_arrays_use_one_arrow_udf_without_shuffling_daily_rows(
    spark, awkward_data, static_plans, query, shuffles
):
    plan = get_executed_plan(QUERIES[query](spark, awkward_data))
    assert (
        plan.count("FileScan"),
        plan.count("ArrowEvalPython"),
        plan.count("Exchange"),
    ) == (1, 1, shuffles)


def test_top_n_query_avoids_global_sort(spark, awkward_data, static_plans):
    plan = get_executed_plan(QUERIES["alert_feed"](spark, awkward_data))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_report_scans_use_predicate_pushdown_and_column_pruning(
    spark, awkward_data, static_plans
):
    plan = get_executed_plan(QUERIES["reporting_gaps"](spark, awkward_data))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all(
        "PushedFilters: [IsNotNull" in scan and "report_id" not in scan
        for scan in scans
    )


def test_reports_are_partially_aggregated_before_first_shuffle(
    spark, awkward_data, static_plans
):
    plan = get_executed_plan(QUERIES["reports_to_panel"](spark, awkward_data))
    assert "partial_max" in plan.rsplit("Exchange", 1)[1]
