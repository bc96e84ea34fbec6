"""A salted join for skewed keys, implemented using only DataFrame functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    sequence,
)

from shardwright.operators.joins import row_salt
from shardwright.session import task_count

# Target salt bucket size: this many rows or this fraction of a task's rows, whichever is larger.
ROWS_PER_SALT = 200
TASK_LOAD_FRACTION = 1 / 4


def skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    key_counts: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` with ``lookup_df`` on ``key``, salting hot keys to spread them across tasks.

    ``key_counts`` has two columns: the join key and its count in ``rows``. It is computed if
    omitted. Only the hot keys are broadcast, and there are at most a few per task.
    """
    key_counts = (rows.groupBy(key).count() if key_counts is None else key_counts).toDF(
        key, "_rows"
    )
    target_rows = key_counts.agg(
        F.sum("_rows") * TASK_LOAD_FRACTION / task_count(rows.sparkSession)
    ).scalar()
    salts_per_key = ceil(
        col("_rows") / greatest(target_rows, lit(ROWS_PER_SALT))
    ).alias("_salts")
    hot_keys_df = broadcast(key_counts.select(key, salts_per_key).where("_salts > 1"))
    n_salts = coalesce("_salts", lit(1))
    salted_df = rows.join(hot_keys_df, key, "left").withColumn(
        "_salt", row_salt(rows, n_salts)
    )
    replicated_df = lookup_df.join(hot_keys_df, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )
