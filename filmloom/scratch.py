"""Intermediate tables, stored in the shared checkpoint directory to survive executor loss."""

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from filmloom.files import ManagedDirectory
from filmloom.session import is_local_mode

_scoped_folders: ContextVar[list[ManagedDirectory] | None] = ContextVar(
    "scoped_folders", default=None
)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="filmloom-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under ``spark.checkpoint.dir``."""
    folder = ManagedDirectory(spark, _get_checkpoint_root(spark), f"filmloom-{label}")
    if (scope_folders := _scoped_folders.get()) is not None:
        scope_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created inside the block on exit.

    Long-running jobs wrap each cycle or batch in a scope. DataFrames backed by these directories
    must not be used outside the block.
    """
    folders: list[ManagedDirectory] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def write_table(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame backed by it.

    Besides truncating lineage, this helps joins in two ways. Spark knows the table's actual size,
    so it only broadcasts small tables. For large tables, both sides of the join are plain
    shuffles, the only plan shape in which adaptive query execution (AQE) splits a skewed key.
    """
    return write_table(rows, scratch_folder(rows.sparkSession, "table"), compression)


def materialize_with_metric(rows: DataFrame, agg_expr: str) -> tuple[DataFrame, Any]:
    """Like `materialize`, but also return a SQL aggregate observed during the same write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, expr(f"{agg_expr} AS measure"))
    )
    return materialized_df, observation.get["measure"]


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count."""
    return materialize_with_metric(rows, "count(1)")
