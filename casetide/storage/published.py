"""Outputs published as plain files directly under a fixed directory, so external tools can read them by path."""

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from casetide.storage.files import Folder

# Writes ``part-*`` files to the given new directory.
Writer = Callable[[str], None]

# Marker file that is present while a directory may contain a mix of old and new files.
INCOMPLETE_MARKER = "_UNFINISHED"


class IncompleteTableError(RuntimeError):
    """Raised when a table is being overwritten, or the overwrite was interrupted and must be rerun."""


def publish_files(
    spark: SparkSession, path: str, suffix: str, write_data: Writer, write_empty: Writer
) -> None:
    """Overwrite the part files in ``path`` with the output of ``write_data``, named ``part-00000<suffix>`` onward.

    Files are staged in a sibling directory and then renamed over those with the same part number, so no
    file is ever partially written. Stale parts from an earlier, larger output are overwritten with the
    zero-row file from ``write_empty``. Files with other names are left untouched. `INCOMPLETE_MARKER` is
    present during the renames. If they are interrupted, it remains until the job is rerun.
    """
    target = Folder(spark, path)
    parent, name = target.address.rsplit("/", 1)
    staging_name = f".{name}-{uuid.uuid4().hex}"
    staging = Folder(spark, f"{parent}/{staging_name}")
    try:
        write_data(f"{staging.path}/rows")
        staged_files = sorted(
            staging.names("rows"),
            key=lambda file: [*map(int, re.findall("[0-9]+", file))],
        )
        target_to_staged = {
            f"part-{index:05d}{suffix}": file for index, file in enumerate(staged_files)
        }
        part_pattern = re.compile(rf"part-[0-9]+{re.escape(suffix)}")
        stale_files = [
            file
            for file in target.names()
            if part_pattern.fullmatch(file) and file not in target_to_staged
        ]
        if stale_files:
            write_empty(f"{staging.path}/blank")
        target.write_text(INCOMPLETE_MARKER, "", replace=True)
        for file in stale_files:
            target.write_bytes(
                file,
                staging.read_bytes(f"blank/{staging.names('blank')[0]}"),
                replace=True,
            )
        for new_name, file in target_to_staged.items():
            staging.move(f"rows/{file}", target, new_name, replace=True)
        target.remove(INCOMPLETE_MARKER)
    finally:
        Folder(spark, parent).remove(staging_name)


class PublishedTable:
    """A Parquet table written directly under ``path`` by `publish_files`. File order preserves row order."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return bool(Folder(self._spark, self.path).names())

    def read(self) -> DataFrame:
        """Read all files under the path. Raises `IncompleteTableError` if they may mix two versions."""
        if Folder(self._spark, self.path).exists(INCOMPLETE_MARKER):
            raise IncompleteTableError(f"{self.path} is only partly replaced")
        return self._spark.read.parquet(self.path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        publish_files(
            self._spark,
            self.path,
            ".parquet",
            df.write.parquet,
            df.limit(0).write.parquet,
        )

    def clear(self) -> None:
        """Truncate the table. Does nothing if the table does not exist."""
        if self.exists():
            self.replace(self._spark.read.parquet(self.path).limit(0))
