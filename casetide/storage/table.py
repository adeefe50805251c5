"""Versioned output tables with atomic commits and idempotent batch writes.

Overwriting a directory in place leaves it unreadable while the job runs, or after it fails. Instead,
each write goes to a new directory under ``data/`` and is committed by a JSON manifest under ``versions/``
that lists the table's directories. Readers see the previous version until that manifest appears.
Concurrent writers are not supported.
"""

import datetime as dt
import json
import time
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from casetide.keys import PARTITION_KEY, get_partition_keys
from casetide.session import create_small_dataframe
from casetide.storage.encoding import plain_encoding_options
from casetide.storage.files import Folder

RETENTION = dt.timedelta(days=1)
MOST_FOLDERS = 16

CompactFn = Callable[[DataFrame], DataFrame]

_UNPARTITIONED = ""
_EMPTY_MANIFEST = {
    "number": 0,
    "published": 0.0,
    "batch": None,
    "batches": [],
    "last_number": -1,
    "folders": {},
}


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class Table:
    """A versioned Parquet table stored under ``path``.

    ``partition`` is a numeric or date expression, such as the row's month, whose cardinality must be
    bounded by the calendar. If a ``schema`` is given, a table that has not been written reads as empty.
    Writes shuffle by partition unless the rows already have `PARTITION_KEY`; that column is not stored.
    A ``plain`` table is written with `plain_encoding_options`, which suits short-lived staging data.

    A write may specify a ``batch`` ID. Replaying the latest batch, as a restarted job or stream does,
    is a no-op. All non-numeric IDs are recorded. Numeric IDs, such as micro-batch IDs, must be
    increasing, and only the highest is recorded.

    A superseded version stays readable for the ``retention`` period. After that, a writer that is still
    running deletes its own expired files. Files from earlier runs are never deleted; `unused_folders`
    lists the directories that are safe to remove.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        partition: Column | None = None,
        retention: dt.timedelta = RETENTION,
        plain: bool = False,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._partition = partition
        self._retention = retention.total_seconds()
        self._plain = plain
        # Maps each path created by this writer to the time it became unreferenced, or None while still in use.
        self._written: dict[str, float | None] = {}

    def version(self) -> int:
        """Return the current version number, which starts at 0 and increases with each commit."""
        return self._current()["number"]

    def batches(self) -> list[str]:
        """Return the non-numeric batch IDs committed so far, oldest first."""
        return self._current()["batches"]

    def has_applied(self, batch: str) -> bool:
        """Return whether ``batch`` has ever been committed."""
        version = self._current()
        return batch in version["batches"] or (
            _is_numeric(batch) and int(batch) <= version["last_number"]
        )

    def is_at(self, batch: str | None) -> bool:
        """Return whether the latest write belongs to ``batch``."""
        return batch is not None and self._current()["batch"] == batch

    def partitions(self) -> list[str]:
        """Return the names of the non-empty partitions."""
        return sorted(self._current()["folders"])

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the names of the partitions that ``rows`` map to."""
        if self._partition is None:
            return [_UNPARTITIONED]
        return sorted(
            str(name) for (name,) in rows.select(self._partition).distinct().collect()
        )

    def folders(self) -> list[str]:
        """Return the Parquet directories of the current version, for external tools to read."""
        return self._paths(self._current(), None)

    def unused_folders(self) -> list[str]:
        """List the ``data/`` directories that no retained version references. Do not call during a write."""
        referenced = set()
        for name in reversed(self._folder.names("versions")):
            version = self._load(name)
            referenced.update(
                folder.split("/")[1]
                for folders in version["folders"].values()
                for folder in folders
            )
            if version["published"] <= time.time() - self._retention:
                break
        return [
            f"{self._folder.path}/data/{name}"
            for name in self._folder.names("data")
            if name not in referenced
        ]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. It stays valid for the retention period."""
        return self._read(self._current(), partitions)

    def read_apart(
        self, partitions: Iterable[str] | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the result of `read` split into partitions from a single write and those from multiple writes."""
        version = self._current()
        names = list(version["folders"] if partitions is None else partitions)
        fragmented = {
            name for name, folders in version["folders"].items() if len(folders) > 1
        }
        single, multi = (
            [name for name in names if (name in fragmented) == is_multi]
            for is_multi in (False, True)
        )
        return self._read(version, single), self._read(version, multi)

    def replace(
        self,
        rows: DataFrame,
        batch: str | None = None,
        partitions: Iterable[str] | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with ``rows``."""
        version = self._current()
        if batch is not None and version["batch"] == batch:
            return
        overwritten = set(version["folders"] if partitions is None else partitions)
        folders = {
            name: list(paths)
            for name, paths in version["folders"].items()
            if name not in overwritten
        }
        for name, folder in self._write(rows).items():
            folders.setdefault(name, []).append(folder)
        update = {
            "batch": batch,
            "folders": folders,
            "schema": rows.drop(PARTITION_KEY).schema.toNullable().jsonValue(),
        }
        if batch is not None:
            update |= (
                {"last_number": int(batch)}
                if _is_numeric(batch)
                else {"batches": [*version["batches"], batch]}
            )
        self._publish(version | update)

    def append(
        self, rows: DataFrame, batch: str | None = None, condense: CompactFn = _identity
    ) -> None:
        """Append ``rows`` to the table, then `compact` any fragmented partitions."""
        self.replace(rows, batch, partitions=())
        self.compact(MOST_FOLDERS, condense)

    def merge(
        self, rows: DataFrame, merge_fn: CompactFn, batch: str | None = None
    ) -> None:
        """Rewrite only the partitions affected by ``rows``, applying ``merge_fn`` to their existing and new rows."""
        if not self.is_at(batch):
            affected_partitions = self.partitions_of(rows)
            self.replace(
                merge_fn(self.read(affected_partitions).unionByName(rows)),
                batch,
                affected_partitions,
            )

    def compact(self, most_folders: int = 1, condense: CompactFn = _identity) -> None:
        """Rewrite partitions spanning more than ``most_folders`` directories, applying ``condense`` to their rows."""
        version = self._current()
        fragmented = [
            name
            for name, folders in version["folders"].items()
            if len(folders) > most_folders
        ]
        if fragmented:
            compacted = self._write(condense(self.read(fragmented)))
            folders = {
                name: paths
                for name, paths in version["folders"].items()
                if name not in fragmented
            }
            folders.update({name: [folder] for name, folder in compacted.items()})
            self._publish(version | {"folders": folders})

    def _current(self) -> dict:
        names = self._folder.names("versions")
        return self._load(names[-1]) if names else _EMPTY_MANIFEST

    def _load(self, name: str) -> dict:
        return _EMPTY_MANIFEST | json.loads(self._folder.read_text(f"versions/{name}"))

    def _read(self, version: dict, partitions: Iterable[str] | None) -> DataFrame:
        schema = (
            StructType.fromJson(version["schema"])
            if version["number"]
            else self._schema
        )
        if schema is None:
            raise FileNotFoundError(f"No table has been written to {self._folder.path}")
        paths = self._paths(version, partitions)
        if not paths:
            return create_small_dataframe(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(*paths)

    def _paths(self, version: dict, partitions: Iterable[str] | None) -> list[str]:
        folders = version["folders"]
        names = folders if partitions is None else partitions
        return [
            f"{self._folder.path}/{folder}"
            for name in names
            for folder in folders.get(name, ())
        ]

    def _write(self, rows: DataFrame) -> dict[str, str]:
        """Write ``rows`` to a new data directory and return a mapping of partition name to relative path."""
        folder = f"data/{uuid.uuid4().hex}"
        path = f"{self._folder.path}/{folder}"
        options = plain_encoding_options(rows) if self._plain else {}
        if self._partition is None:
            rows.drop(PARTITION_KEY).write.options(**options).parquet(path)
            partition_dirs = {_UNPARTITIONED: folder}
        else:
            with_part_df = rows.withColumn("part", self._partition).drop(PARTITION_KEY)
            # Rebalancing writes one file per small partition while still splitting large ones across tasks.
            output_df = (
                with_part_df
                if get_partition_keys(rows)
                else with_part_df.hint("rebalance", "part")
            )
            output_df.write.options(**options).parquet(path, partitionBy="part")
            partition_dirs = {
                name.removeprefix("part="): f"{folder}/{name}"
                for name in self._folder.names(folder)
            }
        self._written.update(dict.fromkeys(partition_dirs.values()))
        return partition_dirs

    def _publish(self, manifest: dict) -> None:
        """Commit ``manifest``, an updated copy of the current one, and delete this writer's expired files."""
        now = time.time()
        version = manifest | {"number": manifest["number"] + 1, "published": now}
        name = f"versions/{version['number']:012d}.json"
        self._folder.write_text(name, json.dumps(version))
        for stale_path in set(self._written).difference(*version["folders"].values()):
            stale_since = self._written[stale_path] = self._written[stale_path] or now
            if stale_since <= now - self._retention:
                self._folder.remove(stale_path)
                del self._written[stale_path]
        self._written[name] = None


def _is_numeric(batch: str) -> bool:
    return batch.isascii() and batch.isdigit()
