"""Transformations for the notice feed, which has one event per confirmed case."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_sub,
    datediff,
    lit,
    posexplode,
    to_date,
    try_divide,
)

from casetide.operators.panel import events_to_panel, has_country
from casetide.operators.reports import GRACE_DAYS
from casetide.storage.scratch import materialize


def deduplicate_cases(notices: DataFrame) -> DataFrame:
    """Return one row per case that has a country and date, with its ``delay`` in days and a ``late`` flag."""
    date = to_date("confirmed_at")
    delay = datediff(to_date("received_at"), date)
    valid_notices = notices.filter(has_country() & col("confirmed_at").isNotNull())
    cases = valid_notices.select(
        "notice_id", "country", date.alias("date"), delay.alias("delay")
    ).distinct()
    return cases.withColumn("late", col("delay") > GRACE_DAYS)


def notices_to_panel(notices: DataFrame) -> DataFrame:
    """Aggregate deduplicated cases into a cumulative country panel."""
    return events_to_panel(deduplicate_cases(notices), col("date"))


def nowcast(
    notices: DataFrame, today: dt.date, days: int = 14, settled_age: int = 30
) -> DataFrame:
    """Estimate each country's daily cases for the last ``days`` up to ``today``, adjusting for reporting delay.

    Only notices received by ``today`` are used. Dates at least ``settled_age`` days old are treated as
    complete, and their delay distribution, pooled over all countries, gives the ``completeness`` at each age.
    ``estimated_cases`` is ``known_cases / completeness``, or null if no settled case was reported that quickly.

    Cases are aggregated once into two short arrays per country, which all later steps reuse.
    """
    age = datediff(lit(today), "date")
    delay = col("delay")
    is_settled = age >= settled_age
    known_cases = deduplicate_cases(notices).filter((age >= 0) & (delay <= age))
    aggregated = known_cases.groupBy("country").agg(
        array(*(count_if(age == n) for n in range(days))).alias("by_age"),
        array(*(count_if(is_settled & (delay <= n)) for n in range(days))).alias(
            "arrived"
        ),
        count_if(is_settled).alias("settled"),
    )
    counts = materialize(aggregated, "delays")
    delay_cdf = counts.agg(
        array(
            *(
                try_divide(F.sum(col("arrived")[n]), F.sum("settled"))
                for n in range(days)
            )
        )
    )
    daily = counts.select(
        "country", posexplode("by_age").alias("age", "known_cases")
    ).select(
        "country",
        date_sub(lit(today), "age").alias("date"),
        "known_cases",
        delay_cdf.scalar()[col("age")].alias("completeness"),
    )
    return daily.withColumn(
        "estimated_cases", try_divide("known_cases", "completeness")
    )
