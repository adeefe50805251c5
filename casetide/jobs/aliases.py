"""Batch job that builds the country alias table and a panel keyed by canonical country name."""

from pyspark.sql import DataFrame

from casetide.operators.aliases import build_alias_table, with_canonical_names
from casetide.operators.sheet import sheet_to_panel
from casetide.storage.scratch import scratch_scope
from casetide.storage.table import Table


def merge_country_aliases(
    sheet: DataFrame, output_folder: str, max_distance_km: float = 150
) -> DataFrame:
    """Overwrite the ``aliases`` and ``panel`` tables and return the aliases. Per-date totals are preserved."""
    spark = sheet.sparkSession
    alias_table = Table(spark, f"{output_folder}/aliases")
    with scratch_scope(spark):
        alias_table.replace(build_alias_table(sheet, max_distance_km))
        Table(spark, f"{output_folder}/panel").replace(
            sheet_to_panel(with_canonical_names(sheet, alias_table.read()))
        )
    return alias_table.read()
