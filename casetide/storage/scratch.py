"""Materialization and caching of reused intermediate results, tolerant of executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from casetide.storage.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_dirs: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and set it as Spark's checkpoint directory if none is set.

    It must be configured explicitly on a cluster. Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="casetide-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_unique_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/casetide/{prefix}-{uuid.uuid4().hex}"


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a `new_unique_dir` path, registered for cleanup with the enclosing `scratch_scope`, if any."""
    path = new_unique_dir(spark, prefix)
    if (scratch_dirs := _scoped_dirs.get()) is not None:
        scratch_dirs.append(path)
    return path


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back.

    This truncates the lineage and freezes generated row IDs and partition IDs. It also gives Spark
    accurate size statistics for choosing between broadcast and shuffle joins.
    """
    spark = rows.sparkSession
    path = new_scratch_dir(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created within a ``with`` block, such as by `materialize`, on exit.

    Intended for recurring work that persists its results elsewhere, such as streaming micro-batches.
    """
    scratch_dirs: list[str] = []
    token = _scoped_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_dirs.reset(token)
        for path in scratch_dirs:
            parent, name = path.rsplit("/", 1)
            Folder(spark, parent).remove(name)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the actions in a ``with`` block. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
