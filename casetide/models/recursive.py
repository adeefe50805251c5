"""Recursive forecasting: a one-day-ahead autoregression whose predictions are fed back as inputs."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    collect_list,
    concat,
    date_add,
    datediff,
    explode,
    isnull,
    lag,
    lead,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
)

from casetide.functions.numeric import clamp
from casetide.functions.risk import DEFAULT_RULE, RiskRule, scaled_trend_terms
from casetide.keys import COUNTRY_KEYS, Keys, date_ordered_window
from casetide.models.linear import LinearModel, fit_linear
from casetide.models.regressors import clip_to_non_negative
from casetide.operators.features import (
    with_daily_cases,
    with_trend_features,
    with_trends,
)
from casetide.operators.risk import extremes_subquery, with_score
from casetide.operators.trends import get_last_n_rows

FORECAST_DAYS = 14

# The longest moving-average window, and the minimum number of daily counts needed to compute features.
_HISTORY_DAYS = 14
_MIN_HISTORY_DAYS = 8


def fit_next_day_model(
    panel: DataFrame, keys: Keys = COUNTRY_KEYS
) -> LinearModel | None:
    """Fit least squares of daily new cases on features known by the previous day, pooled over all series.

    The model has no intercept, so a series with no cases is forecast to stay at zero.
    """
    window = date_ordered_window(keys)
    lagged_averages = {
        f"previous_{name}": lag(name).over(window) for name in ("ma_7", "ma_14")
    }
    train_df = (
        with_trend_features(panel, keys)
        .withColumns(lagged_averages)
        .dropna(subset=list(lagged_averages))
    )
    return fit_linear(
        train_df,
        ["lag_1", "lag_7", *lagged_averages],
        "daily_new_cases",
        intercept=False,
    )


def forecast_recursively(
    panel: DataFrame, model: LinearModel | None, days: int = FORECAST_DAYS
) -> DataFrame:
    """Return the ``predicted`` count for each of the next ``days``, for every country with enough history."""
    return forecast_from_recent_counts(recent_counts(panel), model, days)


def recent_counts(panel: DataFrame, keys: Keys = COUNTRY_KEYS) -> DataFrame:
    """Return the latest ``daily_new_cases`` of each series, covering the forecast's lookback window."""
    daily_df = with_daily_cases(panel, keys).filter(col("daily_new_cases").isNotNull())
    return get_last_n_rows(daily_df, _HISTORY_DAYS, keys).select(
        *keys, "date", "daily_new_cases"
    )


def collect_counts_around_origins(
    panel: DataFrame, origins: Sequence[dt.date], days: int, keys: Keys = COUNTRY_KEYS
) -> DataFrame:
    """For each ``origin_date``, return the `recent_counts` as of that date and the counts of the next ``days``."""
    daily_df = with_daily_cases(panel, keys).filter(col("daily_new_cases").isNotNull())
    daily_df = daily_df.withColumn(
        "outdated_on", lead("date", _HISTORY_DAYS).over(date_ordered_window(keys))
    )

    def is_in_window(origin: Column) -> Column:
        return (datediff("date", origin) <= days) & (
            isnull("outdated_on") | (col("outdated_on") > origin)
        )

    matching_origins = F.filter(lit(list(origins)).cast("array<date>"), is_in_window)
    return daily_df.select(
        *keys, explode(matching_origins).alias("origin_date"), "date", "daily_new_cases"
    )


def forecast_from_recent_counts(
    recent_df: DataFrame,
    model: LinearModel | None,
    days: int = FORECAST_DAYS,
    keys: Keys = COUNTRY_KEYS,
) -> DataFrame:
    """Forecast recursively from `recent_counts`, or from their sums over several series."""
    forecasts_df = _extend_with_forecast(recent_df, model, days, keys).filter(
        col("horizon") > 0
    )
    return forecasts_df.withColumnsRenamed(
        {"date": "target_date", "daily_new_cases": "predicted"}
    )


def forecast_risk(
    panel: DataFrame,
    model: LinearModel | None,
    days: int = FORECAST_DAYS,
    rule: RiskRule = DEFAULT_RULE,
) -> DataFrame:
    """Compute risk scores for the forecast days, scaled by the observed extremes and with recency fixed at 1."""
    trends_df = with_trends(
        _extend_with_forecast(recent_counts(panel), model, days)
    ).filter(col("horizon") > 0)
    with_extremes_df = trends_df.withColumn(
        "extremes", extremes_subquery(with_trend_features(panel))
    )
    terms = {
        name: clamp(term, 0.0, 1.0)
        for name, term in scaled_trend_terms(col("extremes")).items()
    }
    scored_df = with_score(with_extremes_df, {**terms, "recency": lit(1.0)}, rule)
    return scored_df.select(
        "country",
        "horizon",
        col("date").alias("target_date"),
        "ma_7",
        "risk_score",
        "risk_label",
    )


def _extend_with_forecast(
    recent_df: DataFrame,
    model: LinearModel | None,
    days: int,
    keys: Keys = COUNTRY_KEYS,
) -> DataFrame:
    """Return each series' recent daily counts followed by its forecast. ``horizon`` is 0 on the last observed day.

    The recursion is a fold over one short array per series, so all steps run in a single stage.
    """
    series_df = recent_df.groupBy(*keys).agg(
        F.max("date").alias("last_date"),
        sort_array(collect_list(struct("date", "daily_new_cases")), asc=False)[
            "daily_new_cases"
        ].alias("counts"),
    )
    series_df = series_df.filter(size("counts") >= _MIN_HISTORY_DAYS)

    def prepend_prediction(counts: Column, _: Column) -> Column:
        inputs = {
            "lag_1": counts[0],
            "lag_7": counts[6],
            "previous_ma_7": _mean_of_first(counts, 7),
            "previous_ma_14": _mean_of_first(counts, 14),
        }
        return concat(array(clip_to_non_negative(model.estimate(inputs))), counts)

    if model is None:
        extended_df = series_df.limit(0)
    else:
        extended_df = series_df.withColumn(
            "counts",
            aggregate(array_repeat(lit(0), days), "counts", prepend_prediction),
        )
    exploded_df = extended_df.select(
        *keys, "last_date", posexplode_outer("counts").alias("age", "daily_new_cases")
    )
    dated_df = exploded_df.withColumn("horizon", days - col("age")).withColumn(
        "date", date_add("last_date", "horizon")
    )
    return dated_df.select(*keys, "horizon", "date", "daily_new_cases")


def _mean_of_first(counts: Column, days: int) -> Column:
    window = F.slice(counts, 1, days)
    return aggregate(window, lit(0.0), lambda acc, x: acc + x) / size(window)
