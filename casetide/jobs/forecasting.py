"""Jobs that compute and publish forecast tables."""

from pyspark.sql import DataFrame

from casetide.keys import LOCATION_KEYS
from casetide.models.forecast import (
    fit_forecasters,
    forecasts,
    build_labelled_targets,
    materialize_forecast_origins,
)
from casetide.models.hierarchy import build_base_forecasts, reconcile
from casetide.models.store import ModelStore
from casetide.models.training import TRAIN, filter_split
from casetide.operators.sheet import sheet_to_panel
from casetide.storage.scratch import scratch_scope
from casetide.storage.table import Table


def publish_forecasts(features: DataFrame, output_folder: str) -> DataFrame:
    """Fit and save the ``models``, then write their forecasts from each country's latest date to ``forecast``.

    Returns these forecasts together with those for the test period.
    """
    spark = features.sparkSession
    origins = materialize_forecast_origins(features)
    store = ModelStore(spark, f"{output_folder}/models")
    models = fit_forecasters(filter_split(build_labelled_targets(origins), TRAIN))
    store.save({str(horizon): model for horizon, model in models.items()})

    predictions = forecasts(
        origins, {int(horizon): model for horizon, model in store.load().items()}
    )
    Table(spark, f"{output_folder}/forecast").replace(
        predictions.filter("is_latest").drop("is_latest", "actual")
    )
    return predictions


def publish_reconciled_forecasts(sheet: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with reconciled location, country and global forecasts, and return it."""
    table = Table(sheet.sparkSession, path)
    with scratch_scope(sheet.sparkSession):
        table.replace(
            reconcile(
                build_base_forecasts(
                    sheet_to_panel(sheet, LOCATION_KEYS), sheet_to_panel(sheet)
                )
            )
        )
    return table.read()
