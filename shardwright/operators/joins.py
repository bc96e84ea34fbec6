"""Join strategies for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from shardwright.session import task_count

BROADCAST_BYTES = 64 << 20
# Keys with more rows than this are salted across multiple tasks.
ROWS_PER_SALT = 2000

# Maximum Bloom filter size in 64-bit words. Pruning is effective up to about ten keys per word.
BLOOM_WORDS = 1 << 21

_ROW_OVERHEAD_BYTES = 64
_BLOOM_BITS_PER_KEY = 4


def estimate_row_bytes(*columns: Column) -> Column:
    """Estimate the size in bytes of a row of these columns in a broadcast table."""
    row_text = concat_ws("", *(column.cast("string") for column in columns))
    return octet_length(row_text) + _ROW_OVERHEAD_BYTES


def total_bytes(table: DataFrame) -> Column:
    """Return an aggregate for the size of ``table``, since Spark's estimates can be far off."""
    return coalesce(
        F.sum(estimate_row_bytes(*(table[name] for name in table.columns))), lit(0)
    )


def fits_broadcast(table: DataFrame, size: int | None = None) -> bool:
    """Return whether ``table`` can be broadcast. ``size`` is its :func:`total_bytes`, if known."""
    return (
        table.agg(total_bytes(table)).first()[0] if size is None else size
    ) <= BROADCAST_BYTES


def bloom_prefilter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], num_words: int = BLOOM_WORDS
) -> DataFrame:
    """Drop nearly all rows that have no match in ``keys``, without shuffling ``rows``.

    The keys are aggregated into a Bloom filter of at most ``num_words`` rows, regardless of key
    count. There are no false negatives, but false positives pass, so an exact join must follow.
    """
    key_hash = xxhash64(*(col(name).cast(rows.schema[name].dataType) for name in on))
    word_index = pmod(shiftright(key_hash, 6 * _BLOOM_BITS_PER_KEY), lit(num_words))
    one, bitmask = lit(1).cast("long"), lit(0)
    for i in range(_BLOOM_BITS_PER_KEY):
        bit_index = shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        bitmask = bitmask.bitwiseOR(call_function("shiftleft", one, bit_index))
    bloom_df = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == bloom_df["_word"]) & (
        bitmask.bitwiseAND(bitwise_not(bloom_df["_bits"])) == 0
    )
    return rows.join(broadcast(bloom_df), might_contain, "left_semi")


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    size: int | None = None,
    max_repeats: int | None = None,
) -> DataFrame:
    """Use a broadcast join if the measured size of ``table`` allows, otherwise a salted join.

    Both sides may be computed twice, so materialize expensive inputs first. See
    :func:`fits_broadcast` for ``size`` and :func:`salted_join` for ``max_repeats``.
    """
    if fits_broadcast(table, size):
        return rows.join(broadcast(table), list(on), how)
    return salted_join(rows, table, on, how, max_repeats)


def row_salt(rows: DataFrame, num_salts: Column) -> Column:
    """Return a salt in ``[0, num_salts)`` hashed from each row's values and partition ID.

    The partition ID spreads out identical rows from different tasks. The salt does not depend on
    row order within a partition, so a retried task produces the same salts.
    """
    return pmod(xxhash64(spark_partition_id(), *rows.columns), num_salts)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    max_repeats: int | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting the hot keys of ``rows``.

    The number of hot keys is capped at the task count, since no more than that can each exceed one
    task's share. Their rows are salted by hash, and matching ``table`` rows are replicated per salt.
    ``max_repeats`` is a known upper bound on rows per key; if it is low, skew detection is skipped.
    """
    spark, on = rows.sparkSession, list(on)
    unsalted_join_df = rows.join(table.hint("merge"), on, how)
    if max_repeats is not None and max_repeats <= ROWS_PER_SALT:
        return unsalted_join_df
    num_tasks = task_count(spark)
    key_hash = xxhash64(*on).alias("_key")
    hot_keys = (
        rows.groupBy(key_hash)
        .agg(ceil(count("*") / ROWS_PER_SALT).alias("_salts"))
        .where("_salts > 1")
        .orderBy(desc("_salts"))
        .limit(num_tasks)
        .toArrow()
    )
    if not hot_keys.num_rows:
        return unsalted_join_df

    num_salts = least(coalesce("_salts", lit(1)), lit(num_tasks))
    hot_keys = broadcast(spark.createDataFrame(hot_keys))

    def add_salt(df: DataFrame, salt) -> DataFrame:
        with_salt_counts_df = df.select("*", key_hash).join(hot_keys, "_key", "left")
        return with_salt_counts_df.withColumn("_salt", salt).drop("_key", "_salts")

    key_casts = {name: table[name].cast(rows.schema[name].dataType) for name in on}
    salted_df = add_salt(rows, row_salt(rows, num_salts))
    replicated_df = add_salt(
        table.withColumns(key_casts), explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )
