"""Compare approximate query results with exact values."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, date_add, lit

from casetide.operators.quality import estimate_daily_coverage
from casetide.plans.quality.queries import (
    daily_reporting_coverage,
    reporting_delay_quantiles,
)
from casetide.plans.trends.queries import feature_quantiles
from tests.builders import FIRST_DAY, collect_sorted
from tests.compare import get_expected_pandas, run_sql

VALID_REPORTS_SQL = "FROM case_reports WHERE country <> '' AND confirmed >= 0 AND report_date <= published_at::DATE"


def assert_near_rank(
    values: pd.Series, estimate: float, quantile: float, relative_error: float
) -> None:
    (indices,) = np.nonzero(np.isclose(np.sort(values), estimate, rtol=1e-9, atol=1e-9))
    assert (
        np.abs(indices + 1 - quantile * len(values)).min()
        <= relative_error * len(values) + 1
    )


def test_feature_quantiles_are_within_rank_tolerance(spark, medium_data):
    exact = get_expected_pandas(medium_data, "trend_features").merge(
        get_expected_pandas(medium_data, "risk_scores")
    )
    rows = feature_quantiles(spark, medium_data).collect()
    assert len(rows) == 42
    for row in rows:
        values = exact[row.measure].dropna()
        assert row.value_count == len(values)
        assert_near_rank(values, row.estimate, row.percentile / 100, 0.001)


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_delay_quantiles_are_within_rank_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    reports = (
        run_sql(data_dir, VALID_REPORTS_SQL).to_pandas().drop_duplicates("report_id")
    )
    delay_hours = (
        reports["published_at"] - pd.to_datetime(reports["report_date"])
    ) / pd.Timedelta(hours=1)
    delays_by_country = {
        None: delay_hours,
        **dict(list(delay_hours.groupby(reports["country"]))),
    }
    rows = reporting_delay_quantiles(spark, data_dir).collect()
    assert len(rows) == len(delays_by_country)
    for row in rows:
        delays = delays_by_country[row.country]
        assert (row.reports, row.max_hours) == pytest.approx(
            (len(delays), delays.max()), rel=1e-14
        )
        for estimate, quantile in (
            (row.p50_hours, 0.5),
            (row.p90_hours, 0.9),
            (row.p99_hours, 0.99),
        ):
            assert_near_rank(delays, estimate, quantile, 0.005)


def test_low_cardinality_coverage_is_exact(spark, awkward_data):
    exact = run_sql(
        awkward_data,
        f"""
        WITH reports AS ({VALID_REPORTS_SQL})
        SELECT report_date, count(*), count(DISTINCT (country, province)), count(DISTINCT country),
               (SELECT count(DISTINCT (country, province)) FROM reports week
                WHERE week.report_date BETWEEN day.report_date - 6 AND day.report_date)
        FROM reports day GROUP BY report_date ORDER BY report_date
        """,
    )
    assert collect_sorted(daily_reporting_coverage(spark, awkward_data)) == [
        tuple(row.values()) for row in exact.to_pylist()
    ]


def test_high_cardinality_coverage_is_within_tolerance_and_ignores_duplicates_and_order(
    spark,
):
    reports = spark.range(0, 120_000, numPartitions=1).select(
        (col("id") % 9001).cast("string").alias("country"),
        col("id").cast("string").alias("province"),
        date_add(lit(FIRST_DAY), (col("id") % 2).cast("int")).alias("report_date"),
        lit(1).alias("confirmed"),
        lit("2024-01-01").cast("timestamp_ntz").alias("published_at"),
    )
    first, second = (
        row[2:] for row in collect_sorted(estimate_daily_coverage(reports))
    )
    assert first == pytest.approx((60_000, 9001, 60_000), rel=0.03)
    assert second == pytest.approx((60_000, 9001, 120_000), rel=0.03)
    assert [
        row[2:]
        for row in collect_sorted(
            estimate_daily_coverage(reports.union(reports).repartition(5))
        )
    ] == [first, second]
