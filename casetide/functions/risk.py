"""Terms, weights, bands and colours for the outbreak risk score."""

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_if,
    create_map,
    datediff,
    lit,
    struct,
    try_element_at,
    when,
)

from casetide.functions.numeric import clamp_min, latest_non_null, min_max_scale

LOW, MEDIUM, HIGH = LABELS = ("Low", "Medium", "High")

# Label colours for the web page and the dashboard charts.
PAGE_COLORS = {LOW: "#00e676", MEDIUM: "#ffb700", HIGH: "#ff3b5c"}
CHART_COLORS = {LOW: "#2ecc71", MEDIUM: "#f39c12", HIGH: "#e74c3c"}


@dataclass(frozen=True)
class RiskRule:
    """Term weights and the upper score thresholds for the low and medium risk bands."""

    growth: float = 0.4
    level: float = 0.3
    acceleration: float = 0.2
    recency: float = 0.1
    low_up_to: float = 33
    medium_up_to: float = 66

    def weigh(self, terms: Mapping[str, Column]) -> dict[str, Column]:
        """Multiply each scaled term by its weight."""
        return {name: getattr(self, name) * term for name, term in terms.items()}

    def score(self, terms: Mapping[str, Column]) -> Column:
        """Combine the scaled terms into a score from 0 to 100. Return null if any term is null."""
        return 100 * reduce(operator.add, self.weigh(terms).values())

    def label(self, score: Column) -> Column:
        """Map a score to its risk label. Upper thresholds are inclusive; a null score returns null."""
        return (
            when(score <= self.low_up_to, LOW)
            .when(score <= self.medium_up_to, MEDIUM)
            .when(score.isNotNull(), HIGH)
        )


DEFAULT_RULE = RiskRule()


def trend_terms() -> dict[str, Column]:
    """Return the three trend terms of a feature row. Negative growth and acceleration are clamped to zero."""
    return {
        "growth": clamp_min(col("growth_rate"), 0.0),
        "level": col("ma_7"),
        "acceleration": clamp_min(col("case_acceleration"), 0.0),
    }


def term_bounds() -> Column:
    """Aggregate the min and max of each trend term and the date into a struct of ``<name>_low``/``<name>_high``."""
    aggregates = []
    for name, term in {**trend_terms(), "date": col("date")}.items():
        aggregates += [
            F.min(term).alias(f"{name}_low"),
            F.max(term).alias(f"{name}_high"),
        ]
    return struct(*aggregates)


def merge_term_bounds(bounds: Column, window: WindowSpec | None = None) -> Column:
    """Merge partial `term_bounds` structs, as a group aggregate or over ``window``."""
    aggregates = {
        f"{name}_{suffix}": agg_func(bounds[f"{name}_{suffix}"])
        for name in (*trend_terms(), "date")
        for suffix, agg_func in (("low", F.min), ("high", F.max))
    }
    return struct(
        *(
            (agg if window is None else agg.over(window)).alias(name)
            for name, agg in aggregates.items()
        )
    )


def scaled_trend_terms(bounds: Column) -> dict[str, Column]:
    """Min-max scale each trend term using ``bounds``."""
    return {
        name: min_max_scale(term, bounds[f"{name}_low"], bounds[f"{name}_high"])
        for name, term in trend_terms().items()
    }


def scaled_terms(bounds: Column) -> dict[str, Column]:
    """Return all four scaled terms. Recency decays hyperbolically from 1 on the last date to 0 on the first."""

    def recency(date: Column) -> Column:
        return 1 / (datediff(bounds["date_high"], date) + 1)

    scaled_recency = min_max_scale(
        recency(col("date")), recency(bounds["date_low"]), lit(1.0)
    )
    return {**scaled_trend_terms(bounds), "recency": scaled_recency}


def label_color(label: Column, colors: Mapping[str, str]) -> Column:
    """Look up the colour of a label. Return null for a null or unknown label."""
    return try_element_at(
        create_map(*(lit(text) for pair in colors.items() for text in pair)), label
    )


def latest_label(label: Column, date: Column) -> Column:
    """Aggregate to the latest non-null label, using its index because strings would prevent hash aggregation."""
    labels = lit(list(LABELS))
    return try_element_at(
        labels, latest_non_null(array_position(labels, label), date).cast("int")
    )


def label_counts(label: Column) -> list[Column]:
    """Return the aggregate columns ``high_risk_count``, ``medium_risk_count`` and ``low_risk_count``."""
    return [
        count_if(label == name).alias(f"{name.lower()}_risk_count")
        for name in reversed(LABELS)
    ]
