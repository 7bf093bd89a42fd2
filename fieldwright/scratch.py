"""Intermediate results, stored in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fieldwright.files import ManagedFolder

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, under the innermost `scratch_scope` if one is active."""
    return f"{_current_scope.get() or _get_shared_scratch_dir(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data created inside the block on exit."""
    scope_dir = ManagedFolder(spark, _get_shared_scratch_dir(spark))
    token = _current_scope.set(scope_dir.path)
    try:
        yield
    finally:
        _current_scope.reset(token)
        scope_dir.remove()


def materialize(
    rows: DataFrame, session: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back, optionally in `session`.

    Unlike a checkpoint, a Parquet table supports column pruning for each consumer and gives the
    planner accurate size statistics.
    """
    spark = session or rows.sparkSession
    path = scratch_path(spark, "rows")
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows`. Unlike `materialize`, this preserves partitioning and row order."""
    sc = rows.sparkSession.sparkContext
    scratch_dir = _get_shared_scratch_dir(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return rows.checkpoint()


def _get_shared_scratch_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fieldwright-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/fieldwright-{sc.applicationId}"
