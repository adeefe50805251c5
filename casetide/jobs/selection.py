"""The job that selects and publishes the best regressor."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from casetide.jobs.dashboard import Dashboard
from casetide.models.regressors import MODEL_NAMES, Regressor, preview_predictions
from casetide.models.selection import compare_model_pairs
from casetide.models.store import ModelStore
from casetide.storage.table import Table


def publish_best_model(
    models: Mapping[str, Regressor], test: DataFrame, output_folder: str
) -> DataFrame:
    """Compare the three regressors on the test set, publish the best one and return the comparison.

    The comparison is written to the ``selection`` table in ``output_folder``. The best model is saved under its
    name in the ``winner`` store, replacing any previous one, and then reloaded to write ``dashboard/predictions``.
    If there are no models or no test rows, no model is selected and all three outputs are left empty.
    """
    spark = test.sparkSession
    comparison = compare_model_pairs(
        {name: models[name] for name in MODEL_NAMES if name in models}, test
    )
    store = ModelStore(spark, f"{output_folder}/winner")
    store.save({row.winner: models[row.winner] for row in comparison.take(1)})
    best_model = next(iter(store.load().values()), None)
    Dashboard(spark, f"{output_folder}/dashboard").predictions.replace(
        preview_predictions(best_model, test)
    )
    selection = Table(spark, f"{output_folder}/selection")
    selection.replace(comparison)
    return selection.read()
