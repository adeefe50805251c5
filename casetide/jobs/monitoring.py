"""Jobs that fit the regressors once and monitor their errors on the rows added by later releases.

The folder contains the ``models``, a training data summary in ``fitted_on``, and for each release the plain
tables ``metrics``, ``predictions``, ``importance`` and ``chart`` under ``releases/<date>``. The ``first_seen``
table records the countries and dates each release added, so evaluating a release does not reparse earlier ones.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, collect_list, lit, when

from casetide.models.regressors import (
    BOOSTED,
    compare_models,
    preview_predictions,
    fit_regressors,
    predict_all,
    summarize_training_data,
)
from casetide.models.store import ModelStore
from casetide.models.training import get_train_test, split_by_position, training_table
from casetide.models.trees import DEFAULT_TREES, TreeSettings, feature_ranking
from casetide.operators.features import with_trend_features
from casetide.operators.releases import list_release_dates, build_release_panel
from casetide.session import create_small_dataframe
from casetide.storage.files import Folder
from casetide.storage.published import PublishedTable
from casetide.storage.scratch import materialize, scratch_scope
from casetide.storage.table import Table

_METRICS_SCHEMA = (
    "release_date date, model string, train_rows bigint, test_rows bigint, mae double, rmse double, r2 double, "
    "baseline_mae double, top_feature string"
)
_FIRST_SEEN_SCHEMA = "country string, date date, release_date date"


def split_release(archive: DataFrame, release: dt.date) -> DataFrame:
    """Materialize the training table of one release in the CSV line archive and add its ``split`` column."""
    return split_by_position(
        materialize(_build_training_rows(archive, release), "training")
    )


def fit_on_release(
    archive: DataFrame,
    release: dt.date,
    folder: str,
    tree_settings: TreeSettings = DEFAULT_TREES,
    split_df: DataFrame | None = None,
) -> None:
    """Fit the three models on the training split of one release in the CSV line archive, and save them.

    Pass the result of `split_release` as ``split_df`` to avoid parsing the release again.
    """
    spark = archive.sparkSession
    with scratch_scope(spark):
        train, _ = get_train_test(
            split_release(archive, release) if split_df is None else split_df
        )
        ModelStore(spark, f"{folder}/models").save(fit_regressors(train, tree_settings))
        Table(spark, f"{folder}/fitted_on").replace(
            summarize_training_data(train).withColumn("release_date", lit(release))
        )


def evaluate_release(
    archive: DataFrame, release: dt.date, folder: str, split_df: DataFrame | None = None
) -> None:
    """Evaluate the saved models on one release, without refitting, and overwrite that release's tables.

    The training release is evaluated on its test split, and any other release on the countries and dates
    absent from all earlier ones. An earlier release is parsed only if it is not yet recorded in ``first_seen``.
    For the training release, pass the result of `split_release` as ``split_df`` to avoid parsing it again.
    """
    spark = archive.sparkSession
    models = ModelStore(spark, f"{folder}/models").load()
    training_summary = Table(spark, f"{folder}/fitted_on").read()
    first_seen = Table(
        spark, f"{folder}/first_seen", _FIRST_SEEN_SCHEMA, col("release_date")
    )
    for prior_release in list_release_dates(
        archive.filter(col("release_date") < release)
    ):
        if not first_seen.has_applied(str(prior_release)):
            with scratch_scope(spark):
                _record_first_seen(
                    first_seen,
                    _build_training_rows(archive, prior_release),
                    prior_release,
                )

    table_names = ("metrics", "predictions", "importance", "chart")
    tables = {
        name: PublishedTable(spark, f"{folder}/releases/{release}/{name}")
        for name in table_names
    }
    with scratch_scope(spark):
        if release == training_summary.first().release_date:
            release_df = (
                split_release(archive, release) if split_df is None else split_df
            )
            _record_first_seen(
                first_seen, release_df.select("country", "date"), release
            )
            _, test = get_train_test(release_df)
        else:
            test = _record_first_seen(
                first_seen, _build_training_rows(archive, release), release
            )
        tables["predictions"].replace(predict_all(models, test))
        tables["chart"].replace(preview_predictions(models.get(BOOSTED), test))
    importance = feature_ranking(spark, models.get(BOOSTED))
    tables["importance"].replace(importance)
    top_feature = when(
        col("model") == BOOSTED,
        importance.filter(col("rank") == 1).select("feature").scalar(),
    )
    metrics = compare_models(
        tables["predictions"].read(), training_summary.drop("release_date")
    )
    release_date_col = lit(release).alias("release_date")
    tables["metrics"].replace(
        metrics.select(release_date_col, "*", top_feature.alias("top_feature"))
    )


def read_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Read each model's error metrics for every evaluated release that has test rows."""
    if not Folder(spark, folder).names("releases"):
        return create_small_dataframe(spark, [], _METRICS_SCHEMA)
    return spark.read.schema(_METRICS_SCHEMA).parquet(f"{folder}/releases/*/metrics")


def _build_training_rows(archive: DataFrame, release: dt.date) -> DataFrame:
    return training_table(with_trend_features(build_release_panel(archive, release)))


def _record_first_seen(first_seen: Table, df: DataFrame, release: dt.date) -> DataFrame:
    """Record and return the rows of ``df`` whose country and date appear in no earlier release.

    Each country's previously seen dates are collected into one array, bounded by the number of calendar days. This
    preserves the partitioning and sort order from the feature computation, and only the new rows are written.
    """
    partition = str(release)
    prior_keys = first_seen.read(
        [name for name in first_seen.partitions() if name < partition]
    )
    seen_dates = (
        prior_keys.groupBy("country")
        .agg(collect_list("date"))
        .toDF("seen_country", "seen_dates")
    )
    is_seen = (col("country") == col("seen_country")) & array_contains(
        "seen_dates", col("date")
    )
    new_rows = materialize(
        df.join(seen_dates.hint("merge"), is_seen, "left_anti"), "added-rows"
    )
    new_keys = new_rows.select("country", "date", lit(release).alias("release_date"))
    first_seen.replace(
        new_keys,
        None if first_seen.has_applied(partition) else partition,
        partitions=[partition],
    )
    return new_rows
