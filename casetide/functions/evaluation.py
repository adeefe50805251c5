"""Helpers that prevent Spark from re-evaluating an expression."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so that downstream filters reuse the result.

    Predicate pushdown inlines an ordinary column's expression at every reference in a filter and
    evaluates each copy. A generator cannot be inlined, so it acts as an optimization barrier.
    """
    return explode(array(value))
