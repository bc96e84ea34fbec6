"""Streaming file sources. Files must be complete when they appear, so move them in atomically."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from shardwright.scratch import materialize_measured, read_parquet, scratch_scope
from shardwright.session import apply_wide_row_settings
from shardwright.sources.trees import (
    FILE_TABLE_SCHEMA,
    LISTING_SCHEMA,
    FolderTree,
    open_tree,
)
from shardwright.storage import Folder, Location
from shardwright.streaming.base import StreamingJob
from shardwright.tasks import map_steps


def stream_table(
    spark: SparkSession,
    table: Location,
    schema: str = FILE_TABLE_SCHEMA,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read an append-only Parquet table as a stream."""
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = apply_wide_row_settings(spark).readStream.options(
        maxFileAge="36500d",
        maxFilesPerTrigger=files_per_batch,
        recursiveFileLookup=True,
    )
    return reader.schema(schema).parquet(Folder(table).glob)


def watch_folder(
    job: StreamingJob,
    root: Location,
    interval: str | None = None,
    apart_from: Location | None = None,
    files_per_batch: int = 100_000,
) -> None:
    """Run ``job`` on new files under ``root``, once or at an ``interval`` such as ``1 minute``.

    The folder is listed as in a batch job, including hidden and empty files. New paths are appended
    to a table in the job's state folder, which the job reads as a stream. The state folder and
    ``apart_from`` are excluded. Each poll does a full listing, so use a table source for very
    large trees.
    """
    spark = job.spark
    root = Folder(root)
    arrivals_dir = job.state / "arrivals"
    poll_delay = (
        interval and spark.range(1).select(expr(f"INTERVAL {interval}")).first()[0]
    )
    arrivals_dir.filesystem.create_dir(arrivals_dir.path())
    while True:
        with scratch_scope():
            files_df = open_tree(
                spark, open_tree(spark, root, apart_from), job.state
            ).rows
            seen_df = read_parquet(spark, LISTING_SCHEMA, arrivals_dir).hint("merge")
            new_df, new_count = materialize_measured(
                files_df.join(seen_df, "rel_path", "anti"), count("*")
            )
            if new_count:
                new_df.write.option("maxRecordsPerFile", files_per_batch).parquet(
                    arrivals_dir.uri, "append"
                )
        listing_df = stream_table(
            spark, arrivals_dir, LISTING_SCHEMA, files_per_batch=1
        )
        job.start(FolderTree(listing_df, root).read()).awaitTermination()
        if not interval:
            return
        time.sleep(poll_delay.total_seconds())


def deduplicate_by_path(files_df: DataFrame, is_thinned: bool = False) -> DataFrame:
    """Deduplicate a stream on ``rel_path``, across all micro-batches and restarts.

    Streaming deduplication has no map-side partial aggregation, so rows are first deduplicated
    within each task. Otherwise a heavily duplicated file would cause skew by sending all its copies
    to one task. Set ``is_thinned`` if an upstream Python step already did this, to avoid another.
    """
    locally_deduped_df = (
        files_df if is_thinned else map_steps(files_df, thin_by="rel_path")
    )
    return locally_deduped_df.dropDuplicates(["rel_path"])
