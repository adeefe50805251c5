"""Regression metrics as aggregate expressions, so one pass can evaluate any number of models or groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, format_number, lit, replace, sqrt, var_pop, when


def mean_absolute_error(actual: Column, predicted: Column) -> Column:
    """Compute the mean absolute error (MAE)."""
    return avg(F.abs(actual - predicted))


def mean_squared_error(actual: Column, predicted: Column) -> Column:
    """Compute the mean squared error (MSE)."""
    error = actual - predicted
    return avg(error * error)


def r_squared(actual: Column, predicted: Column) -> Column:
    """Compute the coefficient of determination, which is negative if predicting the mean does better.

    If ``actual`` has zero variance, the result is 1 for exact predictions and 0 otherwise.
    """
    mse = mean_squared_error(actual, predicted)
    has_variance = F.min(actual) < F.max(actual)
    return when(has_variance, 1 - mse / var_pop(actual)).otherwise(
        (mse == 0).cast("double")
    )


def error_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Return the aggregate columns ``mae``, ``rmse`` and ``r2``."""
    return [
        mean_absolute_error(actual, predicted).alias("mae"),
        sqrt(mean_squared_error(actual, predicted)).alias("rmse"),
        r_squared(actual, predicted).alias("r2"),
    ]


def format_metrics() -> list[Column]:
    """Format ``mae``, ``rmse`` and ``r2`` for display, such as 1,204 and 0.8750."""
    return [
        format_number("mae", 0).alias("mae_text"),
        format_number("rmse", 0).alias("rmse_text"),
        replace(format_number("r2", 4), lit(",")).alias("r2_text"),
    ]
