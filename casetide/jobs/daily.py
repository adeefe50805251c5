"""Daily batch pipeline, from published CSV files to the web page summary."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, get

from casetide.jobs.cleaning import NO_CLEANING, CleaningConfig
from casetide.jobs.dashboard import Dashboard
from casetide.jobs.ingest import load_csv_folder
from casetide.jobs.selection import publish_best_model
from casetide.jobs.summary import (
    SUMMARY_COUNTS,
    SUMMARY_FILE,
    read_summary,
    write_summary,
)
from casetide.models.regressors import (
    BOOSTED,
    FOREST,
    LINEAR,
    compare_models,
    fit_regressors,
    predict_all,
    summarize_training_data,
)
from casetide.models.store import ModelStore
from casetide.models.training import get_train_test, training_table, with_position
from casetide.models.trees import DEFAULT_TREES, TreeSettings, feature_ranking
from casetide.operators.alerts import SPIKE_THRESHOLD, spike_alerts
from casetide.operators.change_points import segment_by_level
from casetide.operators.features import with_trend_features
from casetide.operators.risk import with_risk
from casetide.operators.seasonal import with_decomposition, with_seasonal_alerts
from casetide.operators.snapshot import latest_snapshot, build_risk_summary
from casetide.sources.csv_files import fingerprint
from casetide.storage.scratch import scratch_scope
from casetide.storage.table import Table


def run_daily(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    country: str,
    threshold: float = SPIKE_THRESHOLD,
    tree_settings: TreeSettings = DEFAULT_TREES,
    date_format: str | None = None,
    choose_model: bool = False,
    cleaning: CleaningConfig = NO_CLEANING,
    breakouts: bool = False,
    seasonal: bool = False,
) -> DataFrame:
    """Run the full pipeline on the CSV files in ``input_folder`` and return the report from `build_run_report`.

    The job writes the tables ``panel``, ``quarantine``, ``scored``, ``alerts``, ``training``,
    ``metrics`` and ``importance``, the ``models``, the ``dashboard`` for ``country`` and finally
    ``summary.json`` to ``output_folder``. Dashboard predictions come from the boosted model. With
    ``choose_model`` they come from the best model, which `publish_best_model` also saves.

    If any ``cleaning`` step is enabled, the cleaned panel is stored as ``cleaned`` and feeds all downstream
    outputs. ``breakouts`` adds the ``segments`` table: each country's level segments with breakouts flagged.
    ``seasonal`` adds the ``seasonal_anomalies`` table: the days above the seasonal baseline.

    Each table and the set of models is committed atomically and versioned by its input files and settings,
    so a rerun skips outputs that are up to date. Dashboard tables are replaced file by file and are marked
    as incomplete during the write.
    """

    def materialize(
        name: str, version: str, build: Callable[[], DataFrame]
    ) -> DataFrame:
        table = Table(spark, f"{output_folder}/{name}")
        if not table.is_at(version):
            with scratch_scope(spark):
                table.replace(build(), version)
        return table.read()

    data_version = f"{fingerprint(spark, input_folder)} dated {date_format}"
    panel = load_csv_folder(
        spark, input_folder, output_folder, date_format, data_version
    )
    if cleaning != NO_CLEANING:
        raw_panel = panel
        data_version = f"{data_version} after {cleaning.version(spark)}"
        panel = materialize("cleaned", data_version, lambda: cleaning.apply(raw_panel))
    scored = materialize(
        "scored", data_version, lambda: with_risk(with_trend_features(panel))
    )
    alerts = materialize(
        "alerts",
        f"{data_version} above {threshold}",
        lambda: spike_alerts(scored, threshold),
    )
    if breakouts:
        materialize("segments", data_version, lambda: segment_by_level(scored))
    if seasonal:
        materialize(
            "seasonal_anomalies",
            f"{data_version} above {threshold}",
            lambda: _detect_seasonal_anomalies(scored, threshold),
        )
    training = materialize(
        "training",
        data_version,
        lambda: with_position(training_table(scored)).drop("position"),
    )
    train, test = get_train_test(training)

    model_version = f"{data_version} with {tree_settings}"
    store = ModelStore(spark, f"{output_folder}/models")
    if store.catalog.is_at(model_version):
        models = store.load()
    else:
        models = fit_regressors(train, tree_settings)
        store.save(models, model_version)
    materialize(
        "metrics",
        model_version,
        lambda: compare_models(
            predict_all(models, test), summarize_training_data(train)
        ),
    )
    materialize(
        "importance", model_version, lambda: feature_ranking(spark, models.get(BOOSTED))
    )

    Dashboard(spark, f"{output_folder}/dashboard").publish(
        scored, country, models.get(BOOSTED), test
    )
    if choose_model:
        publish_best_model(models, test, output_folder)
    write_summary(
        build_risk_summary(latest_snapshot(scored), alerts.count()),
        f"{output_folder}/{SUMMARY_FILE}",
    )
    return build_run_report(spark, output_folder)


def build_run_report(spark: SparkSession, output_folder: str) -> DataFrame:
    """Build a one-row report from a completed run's stored outputs: row counts, risk counts and each model's R²."""

    def read_table(name: str) -> DataFrame:
        return Table(spark, f"{output_folder}/{name}").read()

    train, test = get_train_test(read_table("training"))
    metrics = read_table("metrics")
    dfs_to_count = {
        "panel_rows": read_table("panel"),
        "feature_rows": read_table("scored"),
        "train_rows": train,
        "test_rows": test,
    }
    r2_cols = {"linear_r2": LINEAR, "forest_r2": FOREST, "boosted_r2": BOOSTED}
    return read_summary(spark, f"{output_folder}/{SUMMARY_FILE}").select(
        *(df.agg(count("*")).scalar().alias(name) for name, df in dfs_to_count.items()),
        *SUMMARY_COUNTS,
        get("top_10_high_risk", 0)["country"].alias("top_country"),
        *(
            metrics.filter(col("model") == model).select("r2").scalar().alias(name)
            for name, model in r2_cols.items()
        ),
    )


def _detect_seasonal_anomalies(features: DataFrame, threshold: float) -> DataFrame:
    daily = features.select("country", "date", "daily_new_cases", "day_of_week")
    return (
        with_seasonal_alerts(with_decomposition(daily), threshold)
        .filter("is_alert")
        .drop("day_of_week", "is_alert")
    )
