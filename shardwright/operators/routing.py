"""Route files directly to the task that writes their shard, regardless of plan size.

When rows are sharded in path-hash order, each shard covers a contiguous hash range. A file's task
can therefore be derived from its path and a small table of split points, and the file is joined to
its shard assignment within that task. This needs one shuffle, whereas joining by path and then
repartitioning by shard would need two.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    expr,
    lag,
    lead,
    lit,
    struct,
    when,
    xxhash64,
)

from shardwright.operators.joins import salted_join
from shardwright.operators.numbering import choose_bucket_count, hash_bucket
from shardwright.session import task_count
from shardwright.tasks import map_steps

# Sort order within a task for rows that share a path.
_FILE, _PLACE, _COMPANION = range(3)
# Broadcast limit for the split points. With one row per hash bucket, only huge paths exceed it.
_CUTS_BYTES = 64 << 20


def join_in_shard_order(
    assignments_df: DataFrame,
    files: DataFrame,
    companions: DataFrame | None = None,
    thin: bool = False,
) -> DataFrame:
    """Left join shard assignments to ``files`` and ``companions`` on ``rel_path``, in shard order.

    ``assignments_df`` must contain complete shards, built from rows numbered by
    :func:`number_rows_by_hash` on their unique ``rel_path``. Assignments without a file or companion
    get nulls, and unassigned files are dropped. ``files`` and ``companions`` may contain duplicates.
    If a row may be heavily duplicated, set ``thin`` to drop most duplicates before the shuffle.
    """
    path_window = Window.partitionBy("_hash", "rel_path", "_task").orderBy("_side")
    joined_cols = {
        name: lag(name).over(path_window) for name in files.drop("rel_path").columns
    }
    payload_df = files.withColumn("_side", lit(_FILE))
    if companions is not None:
        joined_cols |= {
            name: lead(name).over(path_window)
            for name in companions.drop("rel_path").columns
        }
        tagged_companions_df = companions.withColumn("_side", lit(_COMPANION))
        payload_df = payload_df.unionByName(
            tagged_companions_df, allowMissingColumns=True
        )
    if thin:
        keyed_df = payload_df.withColumn("_key", concat_ws(" ", "_side", "rel_path"))
        payload_df = map_steps(keyed_df, thin_by="_key").drop("_key")
    rows = assignments_df.withColumn("_side", lit(_PLACE)).unionByName(
        payload_df, allowMissingColumns=True
    )
    return (
        _repartition_by_split_points(
            _with_hash_bucket(rows), _compute_split_points(assignments_df)
        )
        .withColumns(joined_cols)
        .where(col("_side") == _PLACE)
        .sortWithinPartitions("_hash", "rel_path")
        .select(*assignments_df.columns, *joined_cols)
    )


def _with_hash_bucket(rows: DataFrame) -> DataFrame:
    path_hash = xxhash64("rel_path")
    return rows.withColumns(
        {
            "_hash": path_hash,
            "_bucket": hash_bucket(path_hash, choose_bucket_count(rows)),
        }
    )


def _compute_split_points(assignments_df: DataFrame) -> pa.Table:
    """Return each hash bucket's first shard start, if any, and the running count of split points."""
    shard_start = when(col("pos") == 0, struct("_hash", "rel_path"))
    first_starts_df = (
        _with_hash_bucket(assignments_df)
        .groupBy("_bucket")
        .agg(F.min(shard_start).alias("cut"))
    )
    flattened_df = first_starts_df.selectExpr(
        "_bucket", "cut._hash AS _cut_hash", "cut.rel_path AS _cut_path"
    )
    split_points = flattened_df.toArrow().sort_by("_bucket")
    has_split_point = pc.is_valid(split_points["_cut_hash"]).cast(pa.int64())
    return split_points.append_column("_n_cuts", pc.cumulative_sum(has_split_point))


def _repartition_by_split_points(rows: DataFrame, split_points: pa.Table) -> DataFrame:
    """Assign the ranges between split points to tasks round-robin. Each range holds whole shards."""
    spark = rows.sparkSession
    num_tasks = task_count(rows.sparkSession)
    split_points_df = spark.createDataFrame(split_points)
    if split_points.nbytes <= _CUTS_BYTES:
        rows = rows.join(broadcast(split_points_df), "_bucket")
    else:
        rows = salted_join(rows, split_points_df, ["_bucket"], "inner")
    is_before_split = "_hash < _cut_hash OR _hash = _cut_hash AND rel_path < _cut_path"
    partition_id = expr(
        f"int(pmod(_n_cuts - if({is_before_split}, 1, 0), {num_tasks}))"
    )
    return rows.withColumn("_task", partition_id).repartitionById(num_tasks, "_task")
