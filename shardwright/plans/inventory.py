"""Save a bucket listing as an inventory table, so later jobs need not list the bucket again."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from shardwright.functions.paths import parse_class_id
from shardwright.plans.results import JobResult, Report
from shardwright.scratch import save_table
from shardwright.sources.listing import list_files
from shardwright.storage import Folder, Location


def inventory_bucket(
    spark: SparkSession, source: Location, table: Location
) -> JobResult:
    """Save one row per object under ``source`` to a new Parquet table, without downloading any.

    The columns are ``rel_path``, ``folder``, ``modified_at``, ``size_bytes`` and, for files directly
    inside a class folder, ``class_id``. Use :func:`~shardwright.sources.trees.scan_inventory` to
    load the table as input for any job. Hidden and empty objects are included, but directory
    markers (keys ending in a slash) are not. The table is written only after the listing completes,
    and the report contains the object count. ``source`` may also be a mounted folder.
    """
    source, table = Folder(source), Folder(table)
    if source.is_object_store and not source.pager:
        raise ValueError(
            f"{source} needs its client library installed, or a pager of your own"
        )
    objects = save_table(
        list_files(spark, source).withColumn("class_id", parse_class_id()), table
    )
    return JobResult(
        objects, [Report.of("inventory", objects.withColumn("outcome", lit("ok")))]
    )
