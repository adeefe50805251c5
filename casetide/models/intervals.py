"""Split conformal prediction intervals, calibrated on a forecast's held-out residuals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    collect_list,
    count,
    floor,
    isnull,
    log10,
    percentile_approx,
    struct,
    transform,
)

from casetide.models.regressors import clip_to_non_negative


def with_prediction_interval(
    forecasts: DataFrame, holdout_df: DataFrame, coverage: float = 0.9
) -> DataFrame:
    """Add ``lower`` and ``upper`` bounds that should contain the actual count with probability ``coverage``.

    ``holdout_df`` has ``actual`` and ``predicted`` for rows the models were not trained on. Residuals
    grow sublinearly with the forecast, so their quantiles are computed per horizon and per order of
    magnitude of the forecast. A bucket with too few residuals to estimate both quantiles falls back to
    the nearest magnitude with enough, and then to the whole horizon. One row per horizon is broadcast.
    Bounds are null only for horizons with no held-out rows.
    """
    if not 0 < coverage < 1:
        raise ValueError(f"The coverage must lie between 0 and 1, not {coverage}")
    predicted = col("predicted")
    tail_prob = round((1 - coverage) / 2, 12)
    scale = 1 + predicted
    magnitude = floor(log10(scale))
    labelled_df = holdout_df.filter(col("actual").isNotNull()).withColumn(
        "magnitude", magnitude
    )
    calibrations_df = (
        labelled_df.groupingSets(
            [["horizon", "magnitude"], ["horizon"]], "horizon", "magnitude"
        )
        .agg(
            count("*").alias("known"),
            percentile_approx(
                (col("actual") - predicted) / scale, [tail_prob, 1 - tail_prob], 1000
            ).alias("errors"),
        )
        .filter(isnull("magnitude") | (col("known") * tail_prob >= 1))
        .groupBy("horizon")
        .agg(collect_list(struct("magnitude", "errors")).alias("calibrations"))
    )

    def with_sort_key(calibration: Column) -> Column:
        bucket = calibration["magnitude"]
        return struct(
            bucket.isNull(),
            F.abs(bucket - magnitude),
            bucket,
            calibration["errors"].alias("errors"),
        )

    joined_df = forecasts.join(broadcast(calibrations_df), "horizon", "left")
    joined_df = joined_df.withColumn(
        "errors", array_min(transform("calibrations", with_sort_key))["errors"]
    )
    lower, upper = (
        clip_to_non_negative(predicted + scale * col("errors")[index])
        for index in (0, 1)
    )
    return joined_df.select(
        *forecasts.columns, lower.alias("lower"), upper.alias("upper")
    )
