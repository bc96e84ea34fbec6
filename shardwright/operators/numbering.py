"""Consecutive row numbers and running totals without sorting a whole group in one task.

A plain window function processes each group on a single core. Here each group is split into
order-preserving buckets. Each bucket is numbered independently, then offset by the total of the
preceding buckets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from shardwright.functions.paths import format_shard_name
from shardwright.operators.joins import lookup_join
from shardwright.scratch import materialize
from shardwright.session import task_count

_MAX_BUCKETS = 1 << 16


def choose_bucket_count(rows: DataFrame) -> int:
    """Choose several buckets per task, capped so their totals can be collected to the driver."""
    return min(4 * task_count(rows.sparkSession), _MAX_BUCKETS)


def hash_bucket(key: Column, num_buckets: int) -> Column:
    """Map a 64-bit hash to one of at least ``num_buckets`` equal ranges, preserving order."""
    return shiftright(key, 64 - max((num_buckets - 1).bit_length(), 1))


def add_running_totals(
    rows: DataFrame,
    amounts: Mapping[str, Column],
    order_by: Sequence[Column | str],
    within: Sequence[str],
    bucket: Column | None,
) -> DataFrame:
    """Add a column for each amount with its sum over the preceding rows of the same group.

    ``order_by`` must be unique within a group. ``bucket`` must be non-decreasing in that order and
    have bounded cardinality. ``rows`` is read twice. Pass ``bucket=None`` only when the groups are
    known to be small.
    """
    if bucket is None:
        return rows.withColumns(_exclusive_prefix_sums(amounts, within, order_by))
    keys = _bucket_keys(bucket, within)
    rows = rows.withColumns(keys)
    offset_cols = {name: f"_start_{name}" for name in amounts}
    totals_df = rows.groupBy(*keys).agg(
        *(F.sum(amounts[n]).alias(offset_cols[n]) for n in amounts)
    )
    offsets_df = _compute_bucket_offsets(totals_df, list(offset_cols.values()))
    # The number of groups is unbounded, so join their offsets using the window's partitioning.
    return (
        rows.withColumns(_exclusive_prefix_sums(amounts, list(keys), order_by))
        .join(offsets_df.hint("merge") if within else broadcast(offsets_df), list(keys))
        .withColumns({name: col(name) + col(offset_cols[name]) for name in amounts})
        .drop(*keys, *offset_cols.values())
    )


def _bucket_keys(bucket: Column, within: Sequence[str]) -> dict[str, Column]:
    """Return a bucket's join keys, with group columns wrapped in a struct for null-safe joins."""
    return {"_bucket": bucket} | ({"_group": struct(*within)} if within else {})


def _exclusive_prefix_sums(
    amounts: Mapping[str, Column],
    within: Sequence[str],
    order_by: Sequence[Column | str],
) -> dict[str, Column]:
    window = Window.partitionBy(*within).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {
        name: F.sum(amount).over(running_window) - amount
        for name, amount in amounts.items()
    }


def _compute_bucket_offsets(totals_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace each named per-bucket total with its sum over the group's preceding buckets.

    Without groups the number of rows is bounded, so the offsets are computed on the driver.
    """
    if "_group" in totals_df.columns:
        amounts = {name: col(name) for name in names}
        return totals_df.withColumns(
            _exclusive_prefix_sums(amounts, ["_group"], ["_bucket"])
        )
    buckets = totals_df.toArrow().sort_by("_bucket")
    for name in names:
        offsets = pc.subtract(pc.cumulative_sum(buckets[name]), buckets[name])
        buckets = buckets.drop_columns(name).append_column(name, offsets)
    return totals_df.sparkSession.createDataFrame(buckets)


def number_rows(
    rows: DataFrame, name: str, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Number each group's rows from 0, ordered by the unique key ``order_by``.

    The buckets are range partitions, so large groups are split like any other key range. Partition
    bounds come from sampling, so the rows are materialized before they are counted.
    """
    keys = _bucket_keys(spark_partition_id(), within)
    sort_cols = [*within, *order_by]
    sorted_df = rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    materialized_df = materialize(
        sorted_df.withColumns(keys | {"_row": monotonically_increasing_id()})
    )
    totals_df = materialized_df.groupBy(*keys).agg(
        count("*").alias("_start"), F.min("_row").alias("_first")
    )
    offsets_df = _compute_bucket_offsets(totals_df, ["_start"])
    if within:
        joined_df = lookup_join(materialized_df, offsets_df, list(keys), "inner")
    else:
        joined_df = materialized_df.join(broadcast(offsets_df), "_bucket")
    return joined_df.select(*rows.columns, expr("_start + _row - _first").alias(name))


def number_rows_by_hash(
    rows: DataFrame, name: str, key: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Number each group's rows from 0, ordered by the hash of their unique ``key``.

    The order is deterministic, and cheaper than sorting by key because it needs no sampling.
    """
    key_hash = xxhash64(*key)
    bucket = hash_bucket(key_hash, choose_bucket_count(rows))
    return add_running_totals(rows, {name: lit(1)}, [key_hash, *key], within, bucket)


def number_within_class(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``class_idx``, the zero-based row number within each ``class_id``."""
    return number_rows(rows, "class_idx", order_by, ["class_id"])


def assign_shards(
    rows: DataFrame,
    row_number: Column | str,
    shard_size: Column | int,
    prefix: Column | str = "",
    suffix: str = "",
) -> DataFrame:
    """Assign rows to shards by consecutive ``row_number``, adding ``shard_id``, ``shard``, ``pos``.

    All shards but the last are full. Rows with a null ``row_number`` are left unassigned.
    """
    if isinstance(shard_size, int):
        require_positive(shard_size=shard_size)
    shard_id = integer_divide(row_number, shard_size)
    return rows.withColumns(
        {
            "shard_id": shard_id,
            "shard": format_shard_name(lit(prefix), shard_id, suffix),
            "pos": pmod(row_number, lit(shard_size)),
        }
    )


def count_shard_records(
    assignments_df: DataFrame, shard_size: int, total_records: int
) -> DataFrame:
    """Add ``shard_records`` to :func:`assign_shards` output numbered ``[0, total_records)``."""
    remaining = lit(total_records) - col("shard_id") * shard_size
    return assignments_df.withColumn("shard_records", least(remaining, lit(shard_size)))


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Return the integer quotient, exact over the full 64-bit range."""
    return call_function("div", dividend, lit(divisor))


def require_positive(**sizes: int) -> None:
    for name, size in sizes.items():
        if size < 1:
            raise ValueError(f"{name} must be at least 1, not {size}")
