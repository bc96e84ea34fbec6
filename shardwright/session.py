"""Spark session settings tuned for tables of files, and helpers to inspect the active session."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Rows hold whole files, so readers and writers must buffer far fewer of them than usual.
WIDE_ROW_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "parquet.page.size.row.check.min": "8",
    "parquet.page.size.row.check.max": "1000",
}

# Jobs consist of many small steps, so keep planning and code generation overhead low.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying :data:`WIDE_ROW_SETTINGS` as defaults.

    The Spark UI is disabled unless ``conf`` enables it.
    """
    builder = SparkSession.builder.appName("shardwright").config(map=_STARTUP_SETTINGS)
    if master:
        builder = builder.master(master)
    return apply_wide_row_settings(builder.config(map=dict(conf or {})).getOrCreate())


def apply_wide_row_settings(spark: SparkSession) -> SparkSession:
    """Apply :data:`WIDE_ROW_SETTINGS` to a session without overriding explicitly set values."""
    for key, value in WIDE_ROW_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults to unset options. Streams started in the block keep their copy."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def task_count(spark: SparkSession) -> int:
    """Return the parallelism for work whose cost Spark cannot estimate, such as reading files by path.

    On a cluster, increase ``spark.sql.shuffle.partitions`` to get more, smaller tasks.
    """
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
