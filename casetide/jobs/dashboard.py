"""Dashboard chart tables, published as plain Parquet files at fixed paths for external tools."""

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from casetide.functions.risk import CHART_COLORS, label_color
from casetide.jobs.summary import SUMMARY_FILE, write_summary
from casetide.models.regressors import preview_predictions
from casetide.models.trees import feature_ranking
from casetide.operators.alerts import SPIKE_THRESHOLD, spike_alerts
from casetide.operators.features import with_trend_features
from casetide.operators.risk import with_risk
from casetide.operators.snapshot import latest_snapshot, build_risk_summary
from casetide.storage.published import PublishedTable
from casetide.storage.scratch import cached


class Dashboard:
    """Manages the ``trend``, ``risk``, ``alerts``, ``predictions`` and ``importance`` tables in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self.trend = PublishedTable(spark, f"{folder}/trend")
        self.risk = PublishedTable(spark, f"{folder}/risk")
        self.alerts = PublishedTable(spark, f"{folder}/alerts")
        self.predictions = PublishedTable(spark, f"{folder}/predictions")
        self.importance = PublishedTable(spark, f"{folder}/importance")

    def publish(
        self,
        features: DataFrame,
        country: str,
        boosted_model: PipelineModel | None = None,
        test: DataFrame | None = None,
    ) -> None:
        """Overwrite the four chart tables for one country.

        ``features`` covers all countries, because scores are scaled across all of them. The risk
        table requires scored features, and the two model tables require the boosted model and its
        test set. Skipped tables are cleared so that no stale rows remain from an earlier run.
        """
        with cached(features.filter(col("country") == country)) as series:
            self.trend.replace(_build_trend_table(series).orderBy("date"))
            if "risk_score" in series.columns:
                self.risk.replace(_build_risk_table(series).orderBy("date"))
            else:
                self.risk.clear()
        if boosted_model is not None and test is not None:
            self.predictions.replace(preview_predictions(boosted_model, test))
            self.importance.replace(
                feature_ranking(features.sparkSession, boosted_model)
            )
        else:
            self.predictions.clear()
            self.importance.clear()

    def publish_release(
        self,
        panel: DataFrame,
        release_date: dt.date,
        threshold: float = SPIKE_THRESHOLD,
    ) -> None:
        """Replace ``trend``, ``risk`` and ``alerts`` with those of all countries, and then ``summary.json``.

        Every row carries the ``release_date``. If the job stops, running it again completes the change.
        """
        with cached(with_risk(with_trend_features(panel))) as scored:
            alerts = spike_alerts(scored, threshold)
            for table, df in (
                (self.trend, _build_trend_table(scored)),
                (self.risk, _build_risk_table(scored)),
                (self.alerts, alerts),
            ):
                table.replace(
                    df.withColumn("release_date", lit(release_date).cast("date"))
                )
            summary = build_risk_summary(
                latest_snapshot(scored), self.alerts.read().count()
            )
            write_summary(summary, f"{self._folder}/{SUMMARY_FILE}")

    def history(self) -> DataFrame:
        """Left-join the stored trend and risk tables, adding ``is_alert`` if alerts have been published."""
        trend, risk = self.trend.read(), self.risk.read()
        join_keys = [name for name in trend.columns if name in risk.columns]
        history = trend.join(risk, join_keys, "left")
        if not self.alerts.exists():
            return history
        alerts = (
            self.alerts.read()
            .select(*join_keys)
            .withColumns({"date": to_date("date"), "is_alert": lit(True)})
        )
        return history.join(alerts, join_keys, "left").fillna(False, ["is_alert"])


def _build_trend_table(features: DataFrame) -> DataFrame:
    return features.select("country", "date", "ma_7", "ma_14")


def _build_risk_table(scored: DataFrame) -> DataFrame:
    color = label_color(col("risk_label"), CHART_COLORS).alias("color")
    return scored.select("country", "date", "risk_score", "risk_label", color)
