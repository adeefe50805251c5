"""Direct multi-step forecasting: one model per horizon predicts the count that many days after a feature row."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from casetide.functions.metrics import error_metrics, mean_absolute_error
from casetide.functions.numeric import clamp
from casetide.keys import date_ordered_window
from casetide.models.linear import LinearModel, fit_linear_by_group, predict_by_group
from casetide.models.regressors import clip_to_non_negative
from casetide.models.training import (
    FEATURES,
    TEST,
    TRAIN,
    has_complete_features,
    filter_split,
    split_by_date,
    with_cutoff_date,
)
from casetide.storage.scratch import materialize

HORIZONS = tuple(range(7, 15))
BACKTEST_HORIZONS = (7, 14)
GAP_SPLIT = "gap"

_TARGET_COLUMN_PREFIX = "ahead_"


def build_forecast_origins(
    features: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Return the complete feature rows with the country's new cases at each horizon, where known.

    Horizons are calendar days, even if the panel has date gaps. ``is_latest`` flags each country's
    last complete row.
    """
    target_columns = {
        f"{_TARGET_COLUMN_PREFIX}{days}": expr(
            "max(daily_new_cases) over "
            f"(partition by country order by date range between {days:d} following and {days:d} following)"
        )
        for days in horizons
    }
    complete_df = features.withColumns(target_columns).filter(has_complete_features())
    is_latest = lead("date").over(date_ordered_window()).isNull()
    return complete_df.select(
        "country", "date", *FEATURES, is_latest.alias("is_latest"), *target_columns
    )


def materialize_forecast_origins(features: DataFrame) -> DataFrame:
    """Materialize `build_forecast_origins` for reuse in fitting and prediction, and add the cutoff date."""
    return with_cutoff_date(materialize(build_forecast_origins(features), "origins"))


def explode_horizons(origins: DataFrame) -> DataFrame:
    """Unpivot to one row per origin and ``horizon``, with its ``target_date`` and nullable ``target`` count."""
    horizon_by_column = {
        name: int(name.removeprefix(_TARGET_COLUMN_PREFIX))
        for name in origins.columns
        if name.startswith(_TARGET_COLUMN_PREFIX)
    }
    target_structs = [
        struct(lit(days).alias("horizon"), col(name).alias("target"))
        for name, days in horizon_by_column.items()
    ]
    exploded_df = origins.select(
        *(name for name in origins.columns if name not in horizon_by_column),
        inline(array(*target_structs)),
    )
    return exploded_df.withColumn("target_date", date_add("date", "horizon"))


def build_labelled_targets(origins: DataFrame) -> DataFrame:
    """Return the origins and horizons with a known ``target``, split so that no test data leaks into training.

    Rows with an origin before the cutoff date and a target date on or after it go to the ``gap`` split.
    """
    labelled_df = explode_horizons(split_by_date(origins)).filter(
        col("target").isNotNull()
    )
    crosses_cutoff = (col("split") == TRAIN) & (
        col("target_date") >= col("cutoff_date")
    )
    return labelled_df.withColumn(
        "split", when(crosses_cutoff, GAP_SPLIT).otherwise(col("split"))
    )


def fit_forecasters(train_df: DataFrame) -> dict[int, LinearModel]:
    """Fit one model per horizon on rows from `build_labelled_targets`, in a single pass.

    Ordinary least squares would be dominated by the few rows with a reporting backlog. Weighting each
    row by the inverse error of a naive forecast approximates least absolute error instead.
    """
    inputs = _build_model_inputs()
    weight = 1 / greatest(F.abs(col("target") - col("level")), 1 + col("level") / 4)
    models = fit_linear_by_group(
        train_df.withColumns(inputs), ["horizon"], list(inputs), "target", weight
    )
    return {horizon: model for (horizon,), model in models.items()}


def with_forecast(df: DataFrame, models: Mapping[int, LinearModel]) -> DataFrame:
    """Add ``predicted`` to rows from `explode_horizons`, dropping horizons that have no model."""
    models_by_key = {(horizon,): model for horizon, model in models.items()}
    predictions_df = predict_by_group(
        df.withColumns(_build_model_inputs()), ["horizon"], models_by_key
    )
    return predictions_df.select(
        *df.columns, clip_to_non_negative(col("prediction")).alias("predicted")
    )


def forecasts(origins: DataFrame, models: Mapping[int, LinearModel]) -> DataFrame:
    """Forecast from each country's latest origin and from every origin in the test period."""
    selected_df = split_by_date(origins).filter(
        (col("split") == TEST) | col("is_latest")
    )
    return with_forecast(explode_horizons(selected_df), models).select(
        "country",
        col("date").alias("origin_date"),
        "horizon",
        "target_date",
        "is_latest",
        col("target").alias("actual"),
        "predicted",
    )


def evaluate_by_horizon(
    targets: DataFrame, models: Mapping[int, LinearModel]
) -> DataFrame:
    """Compute test errors per horizon, with the origin's 7-day average and the training mean as baselines."""
    target = col("target")
    train_stats_df = (
        filter_split(targets, TRAIN)
        .groupBy("horizon")
        .agg(count("*").alias("train_rows"), avg(target).alias("mean"))
    )
    predictions_df = with_forecast(filter_split(targets, TEST), models).join(
        broadcast(train_stats_df), "horizon"
    )
    return predictions_df.groupBy("horizon", "train_rows").agg(
        count("*").alias("test_rows"),
        *error_metrics(target, col("predicted")),
        mean_absolute_error(target, col("ma_7")).alias("naive_mae"),
        mean_absolute_error(target, col("mean")).alias("baseline_mae"),
    )


def backtest(
    features: DataFrame,
    horizons: Sequence[int] = BACKTEST_HORIZONS,
    folds: int = 4,
    fold_days: int = 28,
) -> DataFrame:
    """Run a walk-forward backtest of a least-squares forecast, refitting on the data known before each fold.

    Fold 1 is the latest period whose longest horizon still ends within the data. All folds and
    horizons are fitted in one pass and evaluated in another.
    """
    first_untestable_date = features.agg(
        date_sub(F.max("date"), max(horizons) - 1)
    ).scalar()
    origins = materialize(
        build_forecast_origins(features, horizons).withColumn(
            "end", first_untestable_date
        ),
        "origins",
    )
    folds_df = (
        explode_horizons(origins)
        .filter(col("target").isNotNull())
        .withColumn("fold", explode(sequence(lit(1), lit(folds))))
        .withColumn("start_date", date_sub("end", col("fold") * fold_days))
    )
    group_keys = ["fold", "horizon"]
    target = col("target")
    models = fit_linear_by_group(
        folds_df.filter(col("target_date") < col("start_date")),
        group_keys,
        FEATURES,
        "target",
    )
    predictions_df = predict_by_group(
        folds_df.filter(datediff("date", "start_date").between(0, fold_days - 1)),
        group_keys,
        models,
    )
    metrics_df = predictions_df.groupBy(*group_keys, "start_date", "train_rows").agg(
        count("*").alias("test_rows"),
        *error_metrics(target, clip_to_non_negative(col("prediction"))),
        mean_absolute_error(target, col("ma_7")).alias("naive_mae"),
    )
    return metrics_df.drop("r2")


def _build_model_inputs() -> dict[str, Column]:
    """Build the model inputs from the origin's features and the target's weekday.

    ``level`` is the 7-day average capped at twice the previous week's, so a reporting backlog is not
    extrapolated. The growth, acceleration and weekend terms are proportional to it.
    """
    ma_7 = col("ma_7")
    ma_14 = col("ma_14")
    growth = col("growth_rate")
    level = greatest(least(ma_7, 2 * (2 * ma_14 - ma_7)), lit(0.0))
    weekday = (col("day_of_week") + col("horizon")) % 7

    def level_if(condition: Column) -> Column:
        return when(condition, level).otherwise(0.0)

    return {
        "level": level,
        "steady_growth": level_if(F.abs(growth) <= 60) * growth / 100,
        "turning": level * clamp(col("case_acceleration"), -20.0, 20.0) / 100,
        "surge": level_if(col("doubling_time") < 1),
        "weekend": level_if(weekday >= 5),
        "yesterday": least("lag_1", 3 * level),
        "week_ago": least("lag_7", 7 * level),
        "ma_7": ma_7,
        "ma_14": ma_14,
    }
