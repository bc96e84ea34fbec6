"""Intermediate tables, stored in the shared folder so that they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from shardwright.session import is_local
from shardwright.storage import Folder, Location

_process_scratch_folders: list[Folder] = []
_scoped_scratch_folders: ContextVar[list[Folder]] = ContextVar(
    "scratch_tables", default=_process_scratch_folders
)


def get_shared_folder(spark: SparkSession) -> Folder:
    """This application's part of ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(configured_dir or _get_temp_folder(spark).uri)
    return Folder(sc.getCheckpointDir())


def _get_temp_folder(spark: SparkSession) -> Folder:
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    folder = Folder(tempfile.mkdtemp(prefix="shardwright-"))
    _process_scratch_folders.append(folder)
    return folder


def new_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Return a unique, unused location in the shared folder."""
    return get_shared_folder(spark) / f"{purpose}-{uuid.uuid4().hex}"


def process_scoped_folder(spark: SparkSession, purpose: str) -> Folder:
    """Return a :func:`new_scratch_folder` that is deleted on process exit."""
    folder = new_scratch_folder(spark, purpose)
    _process_scratch_folders.append(folder)
    return folder


def scoped_folder(spark: SparkSession, purpose: str) -> Folder:
    """Return a :func:`new_scratch_folder` that is deleted on :func:`scratch_scope` or process exit."""
    folder = new_scratch_folder(spark, purpose)
    _scoped_scratch_folders.get().append(folder)
    return folder


def read_parquet(
    spark: SparkSession, schema: StructType | str, *locations: Location
) -> DataFrame:
    """Read Parquet with an explicit schema, avoiding a schema inference job."""
    return spark.read.schema(schema).parquet(
        *(Folder(location).glob for location in locations)
    )


def save_table(
    rows: DataFrame, location: Location, spark: SparkSession | None = None
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the table already exists."""
    rows.write.parquet(Folder(location).uri)
    return read_parquet(spark or rows.sparkSession, rows.schema, location)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute ``rows`` once and truncate their lineage.

    Unlike a checkpoint, a Parquet table supports column pruning and gives the optimizer accurate
    size statistics. The table is deleted when the enclosing :func:`scratch_scope` or the process
    exits.
    """
    return save_table(rows, scoped_folder(rows.sparkSession, "table"), spark)


def materialize_measured(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """:func:`materialize` ``rows`` and compute an aggregate metric (0 if null) in the same job."""
    observation = Observation()
    table = materialize(rows.observe(observation, metric.alias("value")))
    return table, observation.get["value"] or 0


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit.

    DataFrames that jobs returned inside the block cannot be used afterwards.
    """
    folders: list[Folder] = []
    token = _scoped_scratch_folders.set(folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        _remove_scratch_folders(folders)


def _remove_scratch_folders(made: list[Folder]) -> None:
    for folder in reversed(made):
        with suppress(OSError):
            folder.filesystem.delete_dir(folder.path())


atexit.register(_remove_scratch_folders, _process_scratch_folders)
