"""Least-squares regression solved from moments aggregated in Spark.

One pass fits a model for every group, such as all horizons and folds of a backtest. Constant and
collinear inputs get the exact minimum-norm solution. Predictions are plain column expressions, so
they also work on streaming DataFrames.
"""

import dataclasses
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, get, lit

from casetide.keys import Keys
from casetide.models.moments import Moments, compute_moments_by_group
from casetide.session import create_small_dataframe
from casetide.storage.files import Folder

_MODEL_FILE = "linear.json"
# Singular values of the correlation matrix below this fraction of the largest are treated as rounding noise.
_RANK_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Term:
    """One input's ``coefficient``, which applies after standardising with ``mean`` and ``deviation``."""

    name: str
    coefficient: float
    mean: float
    deviation: float

    @property
    def slope(self) -> float:
        """The change in the prediction per unit of the unscaled input."""
        return self.coefficient / self.deviation if self.deviation else 0.0


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model and its feature scaling."""

    intercept: float
    terms: tuple[Term, ...]
    train_rows: int

    @property
    def offset(self) -> float:
        """The prediction when all inputs are 0. ``intercept`` is the prediction when all are at their means."""
        return self.intercept - sum(term.slope * term.mean for term in self.terms)

    def estimate(self, inputs: Mapping[str, Column] | None = None) -> Column:
        """Build the prediction expression from ``inputs``, or by default from the columns named after the terms."""
        get_input = col if inputs is None else inputs.__getitem__
        return sum(
            (term.slope * (get_input(term.name) - term.mean) for term in self.terms),
            lit(self.intercept),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, as MLlib models do."""
        return df.withColumn("prediction", self.estimate())

    def save(self, path: str) -> None:
        """Save the model to a new directory at ``path``."""
        Folder(SparkSession.active(), path).write_text(
            _MODEL_FILE, json.dumps(dataclasses.asdict(self), indent=2)
        )

    @classmethod
    def load(cls, path: str) -> "LinearModel":
        """Load a model written by `save`."""
        saved = json.loads(Folder(SparkSession.active(), path).read_text(_MODEL_FILE))
        return cls(
            saved["intercept"],
            tuple(Term(**term) for term in saved["terms"]),
            saved["train_rows"],
        )


def fit_linear(
    df: DataFrame, inputs: Sequence[str], label: str, intercept: bool = True
) -> LinearModel | None:
    """Fit ordinary least squares of ``label`` on ``inputs``. Return None if ``df`` is empty."""
    moments = compute_moments_by_group(df, [*inputs, label]).get(())
    return (
        None if moments is None else _solve_normal_equations(moments, inputs, intercept)
    )


def fit_linear_by_group(
    df: DataFrame,
    keys: Keys,
    inputs: Sequence[str],
    label: str,
    weight: Column | None = None,
) -> dict[tuple, LinearModel]:
    """Fit one model with an intercept per group in a single pass. ``keys`` must have low cardinality."""
    moments_by_key = compute_moments_by_group(df, [*inputs, label], keys, weight)
    return {
        key: _solve_normal_equations(moments, inputs, intercept=True)
        for key, moments in sorted(moments_by_key.items())
    }


def predict_by_group(
    df: DataFrame, keys: Keys, models: Mapping[tuple, LinearModel]
) -> DataFrame:
    """Add ``prediction`` and ``train_rows`` from each row's group model, dropping groups without a model.

    The models must share the same inputs. They are broadcast as one row each.
    """
    key_schema = df.select(*keys).schema.toNullable().toDDL()
    models_df = create_small_dataframe(
        df.sparkSession,
        [
            (*key, model.train_rows, model.offset, [term.slope for term in model.terms])
            for key, model in models.items()
        ],
        f"{key_schema}, train_rows bigint, offset double, slopes array<double>",
    )
    terms = next(iter(models.values())).terms if models else ()
    contributions = (
        get("slopes", index) * col(term.name) for index, term in enumerate(terms)
    )
    joined_df = df.join(broadcast(models_df), list(keys))
    return joined_df.select(
        *df.columns, "train_rows", sum(contributions, col("offset")).alias("prediction")
    )


def build_coefficient_table(
    spark: SparkSession, model: LinearModel | None
) -> DataFrame:
    """Return one row per term plus one for the intercept, or an empty DataFrame if ``model`` is None."""
    rows = (
        []
        if model is None
        else [
            *map(dataclasses.astuple, model.terms),
            ("intercept", model.intercept, None, None),
        ]
    )
    return create_small_dataframe(
        spark, rows, "term string, coefficient double, mean double, deviation double"
    )


def _solve_normal_equations(
    moments: Moments, inputs: Sequence[str], intercept: bool
) -> LinearModel:
    """Solve the normal equations on unit-scaled inputs. The label is the last column of ``moments``."""
    if intercept:
        means = moments.means
        cross_products = moments.covariance
    else:
        means = np.zeros_like(moments.means)
        cross_products = moments.covariance + np.outer(moments.means, moments.means)
    scales = np.sqrt(np.diag(cross_products)[:-1].clip(min=0))
    active = np.flatnonzero(scales)
    gram = cross_products[np.ix_(active, active)] / np.outer(
        scales[active], scales[active]
    )
    coefficients = np.zeros(len(inputs))
    coefficients[active] = np.linalg.lstsq(
        gram, cross_products[active, -1] / scales[active], rcond=_RANK_TOLERANCE
    )[0]
    terms = map(Term, inputs, coefficients.tolist(), means.tolist(), scales.tolist())
    return LinearModel(float(means[-1]), tuple(terms), moments.rows)
