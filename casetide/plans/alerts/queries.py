"""Early-warning and alert analysis queries over the wide sheet."""

from pyspark.sql import DataFrame, SparkSession

from casetide.keys import LOCATION_KEYS
from casetide.operators import alert_analysis, alerts, seasonal
from casetide.operators.breakouts import detect_level_shifts
from casetide.operators.change_points import segment_by_level
from casetide.operators.warning_quality import compare_warnings
from casetide.operators.weekday_norm import detect_weekday_anomalies, weekday_steps
from casetide.plans.inputs import (
    load_sheet_features,
    load_sheet_panel,
    load_sheet_scores,
)
from casetide.storage.scratch import materialize


def trend_z_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the z-score of each day's 7-day average against its country's full history."""
    scored_df = alerts.with_z_scores(load_sheet_features(spark, data_dir))
    return scored_df.select(
        "country", "date", "ma_7", "mean_ma_7", "std_ma_7", "z_score"
    )


def spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a country's 7-day average is over 2.5 standard deviations above its mean."""
    return alerts.spike_alerts(load_sheet_scores(spark, data_dir))


def alert_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five alerts, ordered by country and date."""
    return alerts.preview_alerts(spike_alerts(spark, data_dir))


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five strongest alerts, at most one per country."""
    return alerts.get_strongest_alerts(spike_alerts(spark, data_dir))


def expanding_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes against an expanding window of each country's earlier history."""
    return alerts.detect_expanding_window_spikes(load_sheet_features(spark, data_dir))


def robust_spike_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's sigma-clipped baseline by removing spikes until none remain."""
    return alerts.compute_sigma_clipped_baselines(load_sheet_features(spark, data_dir))


def seasonal_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose daily cases into trend, weekly seasonality and residual, and flag days above the seasonal baseline."""
    daily_df = load_sheet_features(spark, data_dir).select(
        "country", "date", "daily_new_cases", "day_of_week"
    )
    return seasonal.with_seasonal_alerts(seasonal.with_decomposition(daily_df)).drop(
        "day_of_week"
    )


def alert_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert with its likely cause and a one-line summary of the evidence."""
    return alert_analysis.explain_alerts(load_sheet_features(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive alert days into episodes with their duration, peak and cases."""
    return alert_analysis.episodes(load_sheet_features(spark, data_dir))


def alert_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many days before each country's highest peak a real-time alert first fired."""
    return alert_analysis.compute_lead_times(load_sheet_features(spark, data_dir))


def warning_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the real-time rules by confirmed breakouts detected, detection delay and share of timely warnings."""
    columns = ["country", "date", "daily_new_cases", "ma_7", "lag_7"]
    features_df = materialize(
        load_sheet_features(spark, data_dir).select(*columns), "features"
    )
    warnings_by_rule = {
        "spike": alerts.detect_expanding_window_spikes(features_df),
        "breakout": detect_level_shifts(features_df).filter("is_breakout"),
        "seasonal": detect_weekday_anomalies(weekday_steps(features_df)),
    }
    return compare_warnings(warnings_by_rule, segment_by_level(features_df))


def outbreak_onsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which cases resume after 13 or more zero-case days, which the risk score cannot rate."""
    return alert_analysis.detect_onsets(load_sheet_features(spark, data_dir))


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts, episodes and countries that thresholds from 1.5 to 4 would produce."""
    return alert_analysis.sweep_thresholds(load_sheet_features(spark, data_dir))


def spike_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each alert, the three provinces with the most new cases in the trailing week."""
    spikes_df = alerts.spike_days(load_sheet_features(spark, data_dir))
    return alert_analysis.get_top_contributors(
        load_sheet_panel(spark, data_dir, LOCATION_KEYS), spikes_df
    )
