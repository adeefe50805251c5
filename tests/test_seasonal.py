import numpy as np
import pytest

from casetide.operators.features import with_trend_features
from casetide.operators.seasonal import with_decomposition, with_seasonal_alerts
from tests.builders import day, make_panel, totals

WEEKLY_PATTERN = [100, 110, 90, 100, 0, 0, 9000]


@pytest.fixture(scope="module")
def rows(spark):
    anomalous_cases = WEEKLY_PATTERN * 12
    anomalous_cases[43] = 600
    growing_cases = [
        round(cases * 1.05**offset)
        for offset, cases in enumerate([100, 110, 90, 100, 50, 50, 900] * 12)
    ]
    series = {
        "weekly": WEEKLY_PATTERN * 6,
        "planted": anomalous_cases,
        "wave": growing_cases,
        "quiet": [0] * 50 + [3] + [0] * 20,
        "new": [5] * 8,
    }
    features_df = with_trend_features(
        make_panel(spark, {name: totals(daily) for name, daily in series.items()})
    )
    return with_seasonal_alerts(with_decomposition(features_df)).toPandas()


def test_decomposition_components_sum_to_log_cases(rows):
    reconstructed = rows["trend"] + rows["season"] + rows["remainder"]
    np.testing.assert_allclose(
        reconstructed, np.log1p(rows["daily_new_cases"]), atol=1e-12
    )
    assert rows[["expected_cases", "score", "is_alert"]].notna().all(
        axis=None
    ) and "new" in set(rows["country"])


def test_expected_cases_capture_weekly_seasonality(rows):
    weekly_pdf = rows[rows["country"] == "weekly"]
    np.testing.assert_allclose(
        weekly_pdf["expected_cases"], weekly_pdf["daily_new_cases"], atol=1e-6
    )


def test_alerts_only_on_injected_anomaly_despite_larger_weekly_peaks(rows):
    alerts_pdf = rows[rows["is_alert"] & (rows["date"] < day(78))]
    assert alerts_pdf[["country", "date"]].values.tolist() == [["planted", day(44)]]
    assert alerts_pdf["expected_cases"].item() == pytest.approx(110)
