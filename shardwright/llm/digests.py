"""Compute SHA-256 digests of texts that are too long for one row and are stored in chunks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shardwright.llm.batches import build_record_batch, prepare_python_workers
from shardwright.tasks import Batches, column_to_list

_ROWS_PER_BATCH = 10_000


def sha256_by_key(
    df: DataFrame, key_col: str, order_col: str, chunk_col: str, separator: str
) -> DataFrame:
    """Return the hex ``sha256`` digest of each key's chunks, concatenated in ascending ``order_col`` order.

    Null chunks are skipped. Partial SHA-256 digests cannot be merged, so all chunks for a key are
    streamed through a single task, which holds one batch in memory at a time.
    """
    schema = StructType([df.schema[key_col]]).add("sha256", "string").toNullable()
    arrow_schema = to_arrow_schema(schema)

    def iter_digests(batches: Batches) -> Iterator[tuple]:
        rows = (
            row for batch in batches for row in zip(*map(column_to_list, batch.columns))
        )
        for key, group in groupby(rows, itemgetter(0)):
            digest, prefix = hashlib.sha256(), b""
            for _, chunk in group:
                if chunk is not None:
                    digest.update(prefix + chunk)
                    prefix = separator.encode()
            yield key, digest.hexdigest()

    def hash_partition(batches: Batches) -> Batches:
        digests = iter_digests(batches)
        while batch_rows := list(islice(digests, _ROWS_PER_BATCH)):
            yield build_record_batch(list(zip(*batch_rows)), arrow_schema)

    sorted_df = df.repartition(key_col).sortWithinPartitions(key_col, order_col)
    return prepare_python_workers(
        sorted_df.select(key_col, col(chunk_col).cast("binary"))
    ).mapInArrow(hash_partition, schema)
