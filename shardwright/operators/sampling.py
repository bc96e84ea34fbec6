"""Class-balanced sampling of imbalanced data, and shuffling of the samples for training.

All randomness comes from hashing the seed with a row's key. Results are therefore independent of
row order and partitioning, and task retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    log,
    log1p,
    log2,
    sequence,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from shardwright.defaults import DEFAULT_QUOTA, DEFAULT_SEED
from shardwright.operators.joins import lookup_join, total_bytes
from shardwright.operators.numbering import (
    choose_bucket_count,
    hash_bucket,
    require_positive,
    add_running_totals,
    integer_divide,
)
from shardwright.scratch import materialize, materialize_measured
from shardwright.session import task_count

# A class with more samples than this is split across multiple tasks.
DRAWS_PER_TASK = 1 << 14

_TICKS_PER_MEAN_WAIT = 1 << 24


def compute_class_sizes(rows: DataFrame) -> DataFrame:
    return rows.groupBy("class_id").agg(count("*").alias("class_size"))


def largest_class_size(rows: DataFrame) -> int:
    """Return the smallest quota that samples every row, or 1 if the input is empty."""
    return compute_class_sizes(rows).agg(F.max("class_size")).first()[0] or 1


def median_class_size(rows: DataFrame) -> int:
    """Return the lower median of the class sizes, or 1 if the input is empty."""
    median = expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY class_size)")
    return int(compute_class_sizes(rows).agg(median).first()[0] or 1)


def balance_classes(
    rows: DataFrame,
    key: Sequence[str],
    quota: int = DEFAULT_QUOTA,
    seed: int = DEFAULT_SEED,
    within: Sequence[str] = (),
    own_quota: str | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Sample exactly ``quota`` rows from each ``class_id``.

    Each class is sampled in epochs, each a new permutation of its rows, until the quota is met.
    Large classes are thus undersampled and small classes are oversampled as evenly as possible. The
    result has one row per sample, with ``class_size``, ``epoch`` and ``draw_idx`` added.

    ``key`` uniquely identifies a row within its class. Each ``within`` group is sampled separately
    and may set a lower quota in the column named by ``own_quota``. ``rows`` should be narrow. It is
    scanned twice, unless ``n_rows`` shows that it is too small to benefit from prefiltering.
    """
    require_positive(quota=quota)
    group = [*within, "class_id"]
    quota_col = (col(own_quota) if own_quota else lit(quota)).cast("bigint")

    def hash_row(epoch: Column) -> Column:
        return xxhash64(lit(f"draw {seed}"), *group, epoch, *key)

    last_epoch = integer_divide(quota_col - 1, col("class_size"))
    if n_rows is not None and max(n_rows // 4, quota) <= DRAWS_PER_TASK:
        by_class = rows.repartition(task_count(rows.sparkSession), *group)
        with_size = by_class.withColumn(
            "class_size", count("*").over(Window.partitionBy(group))
        )
        exploded = with_size.withColumn("epoch", explode(sequence(lit(0), last_epoch)))
    else:
        candidates = _prefilter_candidates(
            rows, group, hash_row(lit(0).cast("bigint")), quota_col
        )
        exploded = _explode_epochs(candidates, group, key, last_epoch, quota)
    sort_key = hash_row(col("epoch"))
    # The quota bounds the remaining rows per class, so bucketing is only needed for large quotas.
    bucket = (
        hash_bucket(sort_key, choose_bucket_count(rows))
        if quota > DRAWS_PER_TASK
        else None
    )
    ranked = add_running_totals(
        exploded, {"_rank": lit(1)}, [sort_key, *key], [*group, "epoch"], bucket
    )
    samples = ranked.withColumn("draw_idx", expr("epoch * class_size + _rank"))
    return samples.where(col("draw_idx") < quota_col).select(
        *rows.columns, "class_size", "epoch", "draw_idx"
    )


def _prefilter_candidates(
    rows: DataFrame, group: list[str], row_hash: Column, quota: Column
) -> DataFrame:
    """Add ``class_size`` and drop rows whose hash is too high for them to be sampled.

    Builds a log2 histogram of the hashes, with at most 64 bins per class, and keeps the lowest bins
    up to the one that fills the quota. This leaves at most about twice the quota to shuffle and
    sort, regardless of class size, and never drops a row that would be sampled.
    """
    non_negative_hash = shiftright(row_hash, 1) + (1 << 62)
    rows = rows.withColumn("_magnitude", floor(log2(non_negative_hash + 1.0)))
    histogram = rows.groupBy(*group, "_magnitude", quota.alias("_quota")).count()
    count_below = F.sum("count").over(
        Window.partitionBy(group).orderBy("_magnitude")
    ) - col("count")
    class_stats = (
        histogram.withColumn(
            "_needed", when(count_below < col("_quota"), col("_magnitude"))
        )
        .groupBy(group)
        .agg(F.sum("count").alias("class_size"), F.max("_needed").alias("_needed"))
    )
    class_stats, size_bytes = materialize_measured(
        class_stats, total_bytes(class_stats)
    )
    with_stats = lookup_join(rows, class_stats, group, "inner", size_bytes)
    return with_stats.where("_magnitude <= _needed").drop("_magnitude", "_needed")


def _explode_epochs(
    rows: DataFrame,
    group: list[str],
    key: Sequence[str],
    last_epoch: Column,
    quota: int,
) -> DataFrame:
    """Replicate each row once per epoch, repartitioning before the explode multiplies the rows."""
    n_partitions = task_count(rows.sparkSession)
    zero = lit(0).cast("bigint")
    if quota <= DRAWS_PER_TASK:
        partitioned = rows.repartition(n_partitions, *group)
        epochs = sequence(zero, last_epoch)
    else:
        chunk_starts = explode(
            sequence(zero, last_epoch, lit(DRAWS_PER_TASK).cast("bigint"))
        )
        partitioned = rows.withColumn("_first", chunk_starts).repartition(
            n_partitions, *group, *key, "_first"
        )
        epochs = sequence(
            "_first", least(col("_first") + DRAWS_PER_TASK - 1, last_epoch)
        )
    return partitioned.withColumn("epoch", explode(epochs)).drop("_first")


def interleave_classes(
    samples: DataFrame,
    seed: int = DEFAULT_SEED,
    within: Sequence[str] = (),
    quota: int | None = None,
) -> DataFrame:
    """Add ``seq``, an order in which each class with samples left is equally likely to come next.

    Each class is modelled as an independent Poisson process, with an exponentially distributed wait
    before each ``draw_idx``. The waits are memoryless, so sorting by arrival time is equivalent to
    picking the next class at random for each sample, but needs no sequential step.

    ``samples`` is scanned twice, unless ``quota`` guarantees that every class is small.
    """
    return order_by_arrival_time(
        assign_arrival_times(samples, seed, within, quota), within
    )


def assign_arrival_times(
    samples: DataFrame,
    seed: int = DEFAULT_SEED,
    within: Sequence[str] = (),
    quota: int | None = None,
) -> DataFrame:
    """Materialize the samples with their arrival times (step 1 of :func:`interleave_classes`)."""
    group = [*within, "class_id"]
    row_hash = xxhash64(lit(f"wait {seed}"), *group, "draw_idx")
    uniform = (shiftrightunsigned(row_hash, 11) + 1) / float(1 << 53)
    # Integer ticks keep the running totals exact, and therefore independent of the bucketing.
    wait_ticks = floor(log(uniform) * -_TICKS_PER_MEAN_WAIT) + 1
    fits_one_task = quota is not None and quota <= DRAWS_PER_TASK
    bucket = None if fits_one_task else integer_divide(col("draw_idx"), DRAWS_PER_TASK)
    with_totals = add_running_totals(
        samples, {"_clock": wait_ticks}, ["draw_idx"], group, bucket
    )
    return materialize(with_totals.withColumn("_clock", col("_clock") + wait_ticks))


def order_by_arrival_time(
    arrivals: DataFrame, within: Sequence[str] = (), usable: Column | None = None
) -> DataFrame:
    """Add ``seq`` in order of arrival time (step 2 of :func:`interleave_classes`).

    If ``usable`` is given, also add ``usable_seq``, which numbers only the matching rows.
    """
    # Log-scale buckets each hold a small fraction of every class, regardless of its size.
    bucket = floor(
        log1p(col("_clock") / _TICKS_PER_MEAN_WAIT) * choose_bucket_count(arrivals)
    )
    increments = {"seq": lit(1)}
    if usable is not None:
        increments["usable_seq"] = when(usable, 1).otherwise(0)
    ordered = add_running_totals(
        arrivals, increments, ["_clock", "class_id"], within, bucket
    ).drop("_clock")
    if usable is None:
        return ordered
    return ordered.withColumn("usable_seq", when(usable, col("usable_seq")))
