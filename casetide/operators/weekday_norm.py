"""Point-in-time seasonal baseline: the cases expected on a weekday, based on earlier weeks only.

`casetide.operators.seasonal` uses a centered window, so later days can change its result. Here each day
is measured against the preceding week, and that step is compared with the same weekday's in recent weeks.
An alert can therefore be raised as soon as the day closes, and is never retracted.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expm1,
    log1p,
    size,
    sort_array,
    sqrt,
    transform,
    weekday,
)

from casetide.functions.evaluation import evaluate_once
from casetide.functions.numeric import round_for_comparison, clamp_min, sorted_median
from casetide.keys import COUNTRY_KEYS, Keys, date_ordered_window
from casetide.operators.seasonal import robust_deviation

STEP_SCHEMA = "date date, step double"
ALERT_SCHEMA = (
    "date date, daily_new_cases double, expected_cases double, weeks int, score double"
)

# The deviation is floored at sampling noise, so for any expected count the score is at most 2 / e * sqrt(1 + cases).
_MAX_SCORE_PER_SQRT = 0.74


@dataclass(frozen=True)
class WeekdayBaselineRule:
    """The baseline uses the last ``weeks`` and requires ``least_weeks``. A score above ``threshold`` raises an alert.

    A deviation estimated from so few weeks is noisy, so the threshold is higher than the spike threshold.
    """

    weeks: int = 12
    least_weeks: int = 6
    threshold: float = 4.0

    def __post_init__(self):
        if not 1 <= self.least_weeks <= self.weeks:
            raise ValueError(
                "A norm needs at least one week, and no more than it looks back"
            )

    @property
    def lookback_rows(self) -> int:
        """The number of preceding days of a series that a score depends on."""
        return 7 * self.weeks


DEFAULT_WEEKDAY_BASELINE_RULE = WeekdayBaselineRule()


def weekday_steps(features_df: DataFrame, keys: Keys = COUNTRY_KEYS) -> DataFrame:
    """Compute each day's ``baseline``, the mean of the previous 7 days, and its ``step`` from it, in ``ln(1 + cases)``."""
    cases = col("daily_new_cases")
    baseline = log1p(clamp_min(col("ma_7") + (col("lag_7") - cases) / 7, 0.0))
    return features_df.select(
        *keys,
        "date",
        cases,
        baseline.alias("baseline"),
        (log1p(cases) - baseline).alias("step")
    )


def detect_weekday_anomalies(
    steps_df: DataFrame,
    rule: WeekdayBaselineRule = DEFAULT_WEEKDAY_BASELINE_RULE,
    keys: Keys = COUNTRY_KEYS,
) -> DataFrame:
    """Return the days from `weekday_steps` whose ``score`` exceeds the rule's threshold.

    ``expected_cases`` is derived from the baseline and the median step of the same weekday over the preceding
    ``weeks``. The score is in units of those steps' `robust_deviation`, so one past backlog cannot mask an anomaly.
    """
    weekday_window = date_ordered_window([*keys, "weekday"]).rowsBetween(
        -rule.weeks, -1
    )
    prior_steps = col("earlier")
    median_step = col("season")
    expected = col("expected_cases")
    median_abs_deviation = sorted_median(col("distances"))
    score = (log1p("daily_new_cases") - log1p(expected)) / robust_deviation(
        median_abs_deviation, expected
    )
    could_alert = (
        _MAX_SCORE_PER_SQRT * sqrt(1 + col("daily_new_cases")) > rule.threshold
    )
    scored_df = (
        steps_df.withColumn("weekday", weekday("date"))
        .withColumn("earlier", collect_list("step").over(weekday_window))
        .withColumn("weeks", size(prior_steps))
        .filter(could_alert & (col("weeks") >= rule.least_weeks))
        .withColumn("earlier", sort_array(prior_steps))
        .withColumn("season", evaluate_once(sorted_median(prior_steps)))
        .withColumn(
            "distances",
            sort_array(transform(prior_steps, lambda step: F.abs(step - median_step))),
        )
        .withColumn(
            "expected_cases", clamp_min(expm1(col("baseline") + median_step), 0.0)
        )
        .withColumn("score", evaluate_once(score))
    )
    alerts_df = scored_df.filter(round_for_comparison(col("score")) > rule.threshold)
    return alerts_df.select(
        *keys, "date", "daily_new_cases", expected, "weeks", "score"
    )
