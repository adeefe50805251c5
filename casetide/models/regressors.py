"""Train, score and compare the three regression models for daily cases."""

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, inline, lit, struct

from casetide.functions.metrics import (
    error_metrics,
    mean_absolute_error,
    format_metrics,
)
from casetide.functions.numeric import clamp_min
from casetide.models.linear import LinearModel, fit_linear
from casetide.models.training import FEATURES
from casetide.models.trees import (
    BUCKETS,
    DEFAULT_TREES,
    TreeSettings,
    booster,
    bucket_rule,
    fit_ensembles,
    forest,
)
from casetide.operators.ordering import get_top_n
from casetide.session import get_shuffle_partitions
from casetide.storage.scratch import materialize

Regressor = LinearModel | PipelineModel

LINEAR = "Linear Regression"
FOREST = "Random Forest"
BOOSTED = "Gradient Boosting"
MODEL_NAMES = (LINEAR, FOREST, BOOSTED)
NAIVE_BASELINES = ("lag_1", "lag_7", "ma_7")


def fit_baseline(train_df: DataFrame) -> LinearModel | None:
    """Fit a linear regression of ``label`` on all features. Return None if the input is empty."""
    return fit_linear(train_df, FEATURES, "label")


def fit_regressors(
    train_df: DataFrame, settings: TreeSettings = DEFAULT_TREES
) -> dict[str, Regressor]:
    """Fit all three models and return them by name. Return an empty dict if the input is empty."""
    linear_model = fit_baseline(train_df)
    if linear_model is None:
        return {}
    forest_model, boosted_model = fit_ensembles(
        train_df, forest(settings), booster(settings)
    )
    return {LINEAR: linear_model, FOREST: forest_model, BOOSTED: boosted_model}


def clip_to_non_negative(prediction: Column) -> Column:
    """Clip a prediction at 0, since published case counts cannot be negative."""
    return clamp_min(prediction, 0.0)


def with_prediction(
    df: DataFrame, model: Regressor | None, output_col: str = "predicted"
) -> DataFrame:
    """Add the model's prediction, clipped at 0. Return an empty DataFrame if ``model`` is None."""
    if model is None:
        return df.limit(0).withColumn(output_col, lit(None).cast("double"))
    return model.transform(df).select(
        *df.columns, clip_to_non_negative(col("prediction")).alias(output_col)
    )


def with_predictions(df: DataFrame, models: Mapping[str, Regressor]) -> DataFrame:
    """Add one `with_prediction` column per model, named after its key in ``models``.

    Tree ensembles only use bucketized features, so each distinct bucket combination is scored once and
    joined back. ``df`` may be scanned twice and should be cached or materialized.
    """
    models_by_rule: dict[str | None, dict[str, Regressor]] = {}
    for name, model in models.items():
        models_by_rule.setdefault(bucket_rule(model), {})[name] = model
    unbucketed_models = models_by_rule.pop(None, {})
    scored_df = df
    for ensembles in models_by_rule.values():
        bucketizer = next(iter(ensembles.values())).stages[0]
        join_key = array(*BUCKETS).alias("_cell")
        buckets_df = (
            bucketizer.transform(df).select(*BUCKETS).distinct().select("*", join_key)
        )
        for name, model in ensembles.items():
            # Score each ensemble in its own Spark stage, because chaining them in one stage is much slower.
            # An explicit partition count stops AQE from coalescing partitions that are small but slow to score.
            repartitioned_df = buckets_df.repartition(
                get_shuffle_partitions(df.sparkSession)
            )
            buckets_df = with_prediction(
                repartitioned_df, PipelineModel(model.stages[1:]), name
            )
        # Materialize so that later actions do not recompute the predictions and Spark can split skewed join partitions.
        predictions_df = materialize(buckets_df.drop(*BUCKETS), "cell-estimates")
        keyed_df = bucketizer.transform(scored_df).select(*scored_df.columns, join_key)
        scored_df = keyed_df.join(
            predictions_df.hint("shuffle_hash"), "_cell", "left"
        ).drop("_cell")
    for name, model in unbucketed_models.items():
        scored_df = with_prediction(scored_df, model, name)
    return scored_df.select(*df.columns, *models)


def predict_all(models: Mapping[str, Regressor], df: DataFrame) -> DataFrame:
    """Return one row per model and input row, with ``actual`` and ``predicted`` values."""
    prediction_cols = {name: f"predicted_{index}" for index, name in enumerate(models)}
    return _unpivot_predictions(
        with_predictions(
            df, {prediction_cols[name]: model for name, model in models.items()}
        ),
        prediction_cols,
    )


def summarize_training_data(train_df: DataFrame) -> DataFrame:
    """Return the training row count and mean label as a single row, for use in `compare_models`."""
    return train_df.agg(
        count("*").alias("train_rows"), avg("label").alias("mean_label")
    )


def compare_models(predictions_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Compute error metrics per model from the output of `predict_all`.

    ``baseline_mae`` is the MAE of always predicting the mean label from `summarize_training_data`.
    """
    train_rows, mean_label = summary_df.first()
    actual = col("actual")
    return predictions_df.groupBy("model").agg(
        lit(train_rows).cast("bigint").alias("train_rows"),
        count("*").alias("test_rows"),
        *error_metrics(actual, col("predicted")),
        mean_absolute_error(actual, lit(mean_label)).alias("baseline_mae"),
    )


def evaluate_naive_baselines(test_df: DataFrame) -> DataFrame:
    """Compute error metrics for the baselines a model must beat, each using a single feature as its prediction."""
    predictions_df = _unpivot_predictions(
        test_df, {name: name for name in NAIVE_BASELINES}
    )
    metrics_df = predictions_df.groupBy("model").agg(
        count("*").alias("test_rows"), *error_metrics(col("actual"), col("predicted"))
    )
    return metrics_df.select("*", *format_metrics())


def evaluate_by_country(model: Regressor | None, test_df: DataFrame) -> DataFrame:
    """Compute error metrics and ``bias`` per country to show where a pooled model performs poorly."""
    actual = col("label")
    predicted = col("predicted")
    by_country = with_prediction(test_df, model).groupBy("country")
    return by_country.agg(
        count("*").alias("test_rows"),
        *error_metrics(actual, predicted),
        avg(predicted - actual).alias("bias"),
    )


def preview_predictions(
    model: Regressor | None, test_df: DataFrame, limit: int = 200
) -> DataFrame:
    """Return the first ``limit`` test rows by country and date with their predictions, for plotting."""
    preview_df = with_prediction(
        get_top_n(test_df, ["country", "date"], limit, "position"), model
    )
    return preview_df.select(
        "position", "country", "date", col("label").alias("actual"), "predicted"
    )


def _unpivot_predictions(
    df: DataFrame, prediction_cols: Mapping[str, str]
) -> DataFrame:
    predictions = array(
        *(
            struct(lit(name), col(column).alias("predicted"))
            for name, column in prediction_cols.items()
        )
    )
    typed_predictions = predictions.cast(
        "array<struct<model: string, predicted: double>>"
    )
    unpivoted_df = df.select(
        "country", "date", col("label").alias("actual"), inline(typed_predictions)
    )
    return unpivoted_df.select("model", "country", "date", "actual", "predicted")
