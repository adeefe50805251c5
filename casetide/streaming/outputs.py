"""Live monitor sinks for finalized days: feature logging, each type of alert, and model predictions."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    least,
    spark_partition_id,
    sqrt,
    struct,
    var_pop,
    when,
)

from casetide.functions.calendar import year_month
from casetide.functions.evaluation import evaluate_once
from casetide.keys import PARTITION_KEY, preceding_rows_window
from casetide.models.regressors import Regressor, with_prediction
from casetide.models.training import training_table
from casetide.operators.alerts import SPIKE_THRESHOLD, filter_above_baseline
from casetide.operators.breakouts import (
    DEFAULT_SHIFT_RULE,
    SHIFT_SCHEMA,
    SEGMENT_STATE_TYPE,
    ShiftRule,
    update_shift_state,
    explode_shifts,
)
from casetide.operators.features import FEATURE_SCHEMA
from casetide.operators.trends import get_last_n_rows
from casetide.operators.weekday_norm import (
    ALERT_SCHEMA,
    DEFAULT_WEEKDAY_BASELINE_RULE,
    STEP_SCHEMA,
    WeekdayBaselineRule,
    detect_weekday_anomalies,
    weekday_steps,
)
from casetide.storage.scratch import cached
from casetide.storage.table import Table

_BASELINE_TYPE = "struct<rows: bigint, mean: double, squares: double, lowest: double, highest: double>"


class FeatureSink:
    """Appends the features of finalized days to ``features``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.features = Table(
            spark, f"{folder}/features", FEATURE_SCHEMA, year_month("date")
        )

    def add(self, features: DataFrame, batch_id: str) -> None:
        # The monitor's partitions are already sized by row count, so each writes its own monthly files.
        self.features.append(
            features.withColumn(PARTITION_KEY, spark_partition_id()), batch_id
        )


class SpikeAlertSink:
    """Appends to ``alerts`` the finalized days that spike above the baseline of their country's earlier days.

    Each country's history is stored as five summary statistics, which new days update incrementally.
    """

    def __init__(
        self, spark: SparkSession, folder: str, threshold: float = SPIKE_THRESHOLD
    ):
        alert_schema = "country string, date date, ma_7 double, baseline_rows bigint, z_score double"
        self.alerts = Table(spark, f"{folder}/alerts", alert_schema, year_month("date"))
        self._baselines = Table(
            spark, f"{folder}/baselines", f"country string, history {_BASELINE_TYPE}"
        )
        self._threshold = threshold

    def add(self, features: DataFrame, batch_id: str) -> None:
        with cached(features.select("country", "date", "ma_7")) as moving_averages:
            self._judge(moving_averages, batch_id)

    def _judge(self, moving_averages: DataFrame, batch_id: str) -> None:
        history = self._baselines.read()
        baseline = col("baseline")
        merged_stats = _merge_summary_stats(col("history"), col("recent"))
        daily_df = (
            moving_averages.withColumn(
                "recent", _summary_stats(preceding_rows_window())
            )
            .join(history, "country", "left")
            .withColumn("baseline", evaluate_once(merged_stats))
        )
        stddev = sqrt(baseline["squares"] / (baseline["rows"] - 1))
        baseline_df = daily_df.withColumns(
            {
                "baseline_rows": baseline["rows"],
                "baseline_mean": baseline["mean"],
                "baseline_std": when(baseline["lowest"] < baseline["highest"], stddev),
            }
        )
        alerts = filter_above_baseline(baseline_df, self._threshold)
        self.alerts.append(
            alerts.select("country", "date", "ma_7", "baseline_rows", "z_score"),
            batch_id,
        )

        stats_df = (
            moving_averages.groupBy("country")
            .agg(_summary_stats().alias("recent"))
            .join(history, "country", "full")
        )
        self._baselines.replace(
            stats_df.select("country", merged_stats.alias("history")), batch_id
        )


class BreakoutAlertSink:
    """Appends each country's level shifts to ``shifts``, on the first finalized day they are detected.

    Each country's history is stored as the running sums that `update_shift_state` resumes from, so no day is reread.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rule: ShiftRule = DEFAULT_SHIFT_RULE
    ):
        self.shifts = Table(
            spark,
            f"{folder}/shifts",
            f"country string, {SHIFT_SCHEMA}",
            year_month("date"),
        )
        self._stretches = Table(
            spark,
            f"{folder}/stretches",
            f"country string, stretch {SEGMENT_STATE_TYPE}",
        )
        self._rule = rule

    def add(self, features: DataFrame, batch_id: str) -> None:
        if self._stretches.is_at(batch_id):
            return
        previous_state = self._stretches.read()
        with cached(
            update_shift_state(features, previous_state, self._rule)
        ) as updated_state:
            self.shifts.append(explode_shifts(updated_state), batch_id)
            unchanged_state = previous_state.join(
                updated_state.select("country").hint("merge"), "country", "left_anti"
            )
            self._stretches.replace(
                unchanged_state.unionByName(updated_state.drop("shifts")), batch_id
            )


class SeasonalAlertSink:
    """Appends to ``alerts`` the finalized days that are far above their country's weekday baseline.

    Only the steps within the rule's lookback window are stored for each country, so the state is bounded.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: WeekdayBaselineRule = DEFAULT_WEEKDAY_BASELINE_RULE,
    ):
        self.alerts = Table(
            spark,
            f"{folder}/seasonal_alerts",
            f"country string, {ALERT_SCHEMA}",
            year_month("date"),
        )
        self._steps = Table(
            spark, f"{folder}/weekday_steps", f"country string, {STEP_SCHEMA}"
        )
        self._rule = rule

    def add(self, features: DataFrame, batch_id: str) -> None:
        if self._steps.is_at(batch_id):
            return
        # Stored steps have no case counts, so they contribute to the baseline but are not evaluated again.
        steps = weekday_steps(features).unionByName(
            self._steps.read(), allowMissingColumns=True
        )
        with cached(
            steps.repartition("country").sortWithinPartitions("country", "date")
        ) as series:
            self.alerts.append(detect_weekday_anomalies(series, self._rule), batch_id)
            self._steps.replace(
                get_last_n_rows(series, self._rule.lookback_rows).select(
                    "country", "date", "step"
                ),
                batch_id,
            )


class PredictionSink:
    """Appends to ``predictions`` the actual and predicted count of each finalized day with complete features."""

    def __init__(self, spark: SparkSession, folder: str, model: Regressor | None):
        schema = "country string, date date, actual double, predicted double"
        self.predictions = Table(
            spark, f"{folder}/predictions", schema, year_month("date")
        )
        self._model = model

    def add(self, features: DataFrame, batch_id: str) -> None:
        scored = with_prediction(training_table(features), self._model)
        self.predictions.append(
            scored.select("country", "date", col("label").alias("actual"), "predicted"),
            batch_id,
        )


def _summary_stats(window: WindowSpec | None = None) -> Column:
    """Return the count, mean, sum of squared deviations, min and max of ``ma_7``, per group or over a window."""
    aggregates = (
        agg_func("ma_7") for agg_func in (F.count, avg, var_pop, F.min, F.max)
    )
    count, mean, variance, minimum, maximum = (
        agg if window is None else agg.over(window) for agg in aggregates
    )
    return struct(count, mean, variance * count, minimum, maximum).cast(_BASELINE_TYPE)


def _merge_summary_stats(left: Column, right: Column) -> Column:
    """Merge two `_summary_stats` structs (Chan, Golub and LeVeque, 1979). Either may be null."""
    count = left["rows"] + right["rows"]
    delta = right["mean"] - left["mean"]
    merged = struct(
        count,
        left["mean"] + delta * right["rows"] / count,
        left["squares"]
        + right["squares"]
        + delta * delta * left["rows"] * right["rows"] / count,
        least(left["lowest"], right["lowest"]),
        greatest(left["highest"], right["highest"]),
    ).cast(_BASELINE_TYPE)
    return when(left.isNull(), right).when(right["rows"] > 0, merged).otherwise(left)
