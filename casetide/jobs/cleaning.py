"""Optional cleaning steps applied to a country panel before downstream processing."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.operators.aliases import with_canonical_names
from casetide.operators.backlogs import redistribute_backlogs
from casetide.operators.repair import repair_panel
from casetide.storage.table import Table


@dataclass(frozen=True)
class CleaningConfig:
    """Cleaning steps to apply. ``aliases`` is the path of an alias table written by `merge_country_aliases`."""

    aliases: str | None = None
    spread_backlogs: bool = False
    repair_totals: bool = False

    def version(self, spark: SparkSession) -> str:
        """Return a version string that changes with the config and with every write to the alias table."""
        return (
            f"{self} at {Table(spark, self.aliases).version() if self.aliases else 0}"
        )

    def apply(self, panel: DataFrame) -> DataFrame:
        """Apply the enabled cleaning steps to the panel.

        Aliases are merged first, so cases that move between spellings are not mistaken for a revision.
        Totals are repaired last, so the days that the repair flattens are not mistaken for a reporting gap.
        """
        if self.aliases:
            renamed = with_canonical_names(
                panel, Table(panel.sparkSession, self.aliases).read()
            )
            panel = renamed.groupBy("country", "date").agg(
                F.sum("confirmed").alias("confirmed")
            )
        if self.spread_backlogs:
            panel = redistribute_backlogs(panel)
        return repair_panel(panel) if self.repair_totals else panel


NO_CLEANING = CleaningConfig()
