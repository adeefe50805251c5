"""Per-country linear forecast models."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casetide.models.training import TEST, TRAIN

INPUT_COLUMNS = ("lag_1", "lag_7", "ma_7", "ma_14")
ERROR_COLUMNS = (
    "country",
    "train_rows",
    "test_rows",
    "train_rmse",
    "test_mae",
    "naive_mae",
)

_SCHEMA = (
    "country string, train_rows bigint, test_rows bigint, train_rmse double, test_mae double, naive_mae double, "
    "intercept double, lag_1 double, lag_7 double, ma_7 double, ma_14 double"
)


def fit_country_models(targets: DataFrame, min_train_rows: int = 30) -> DataFrame:
    """Return the coefficients and errors of each country with at least ``min_train_rows`` training rows.

    ``targets`` must cover a single horizon. Countries are fitted in parallel on the executors. A country
    has at most one row per day, so the date range bounds a task's memory use.
    """
    schema = StructType.fromDDL(_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    # Nested so that it is pickled by value and executors do not need the package installed.
    def fit_country(table: pa.Table) -> pa.Table:
        inputs = np.column_stack([table[name].to_numpy() for name in INPUT_COLUMNS])
        target = table["target"].to_numpy()
        train_mask = table["is_train"].to_numpy()
        if train_mask.sum() < min_train_rows:
            return arrow_schema.empty_table()
        varies = np.ptp(inputs[train_mask], axis=0) > 0
        means = inputs[train_mask].mean(axis=0)
        stddevs = inputs[train_mask].std(axis=0)
        mean_target = target[train_mask].mean()
        scaled_inputs = (inputs[train_mask] - means)[:, varies] / stddevs[varies]
        slopes = np.zeros(len(INPUT_COLUMNS))
        slopes[varies] = (
            np.linalg.lstsq(
                scaled_inputs, target[train_mask] - mean_target, rcond=1e-11
            )[0]
            / stddevs[varies]
        )
        predictions = mean_target + (inputs - means) @ slopes

        def compute_test_mae(predicted: np.ndarray) -> float | None:
            return (
                None
                if train_mask.all()
                else np.abs(predicted - target)[~train_mask].mean()
            )

        model = {
            "country": table["country"][0].as_py(),
            "train_rows": train_mask.sum(),
            "test_rows": (~train_mask).sum(),
            "train_rmse": np.sqrt(np.square(predictions - target)[train_mask].mean()),
            "test_mae": compute_test_mae(predictions.clip(min=0)),
            "naive_mae": compute_test_mae(table["ma_7"].to_numpy()),
            "intercept": mean_target - means @ slopes,
            **dict(zip(INPUT_COLUMNS, slopes, strict=True)),
        }
        return pa.Table.from_pylist([model], arrow_schema)

    is_train = (col("split") == TRAIN).alias("is_train")
    train_test_df = targets.where(col("split").isin(TRAIN, TEST)).select(
        "country", *INPUT_COLUMNS, "target", is_train
    )
    return train_test_df.groupBy("country").applyInArrow(fit_country, schema)
