"""Helpers for running vectorized code on Arrow batches, split to bound per-task memory."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shardwright.session import apply_wide_row_settings
from shardwright.tasks import Batches, ship_package

# Target chunk size. Intermediate arrays use tens of times as much memory as their input text.
# A row larger than this starts a new chunk and is never split.
PIECE_BYTES = 2 << 20


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit("")).alias(name)


def pieces(batches: Batches, column: int | str) -> Batches:
    """Split batches into chunks at row boundaries, by the byte size of a string or list column."""
    for batch in filter(len, batches):
        values = batch.column(column)
        if pa.types.is_list(values.type):
            sizes = get_list_lengths(values) * values.type.value_type.byte_width
        else:
            sizes = pc.binary_length(values).fill_null(0).to_numpy()
        for start, end in iter_runs(np.cumsum(sizes, dtype=np.int64) // PIECE_BYTES):
            yield batch.slice(start, end - start)


def map_arrow_batches(
    df: DataFrame, column: int | str, func: Callable, return_type: StructType | str
) -> DataFrame:
    """Apply ``func`` to each chunk from :func:`pieces`. It must return a list of output columns."""
    schema = (
        StructType.fromDDL(return_type) if isinstance(return_type, str) else return_type
    )
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Batches) -> Batches:
        for chunk in pieces(batches, column):
            yield build_record_batch(func(chunk), arrow_schema)

    return prepare_python_workers(df).mapInArrow(process_batches, schema)


def with_arrow_columns(
    df: DataFrame,
    source: Column,
    func: Callable,
    return_type: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add the columns that ``func`` computes from an Arrow array of ``source``, one value per row.

    Existing columns with the same names are replaced. All other columns except those in ``drop``
    pass through. They are temporarily renamed by position, so any column name is supported.
    """
    added_schema = StructType.fromDDL(return_type)
    passthrough_cols = df.drop(*added_schema.names, *drop).columns
    input_df = df.select("*", source.alias(uuid.uuid4().hex)).drop(
        *added_schema.names, *drop
    )
    input_df = input_df.toDF(*(f"_{i}" for i in range(len(passthrough_cols) + 1)))

    def append_columns(chunk: pa.RecordBatch) -> list:
        *passthrough_arrays, values = chunk.columns
        return [*passthrough_arrays, *func(values)]

    schema = StructType(input_df.schema.fields[:-1] + added_schema.fields)
    return map_arrow_batches(
        input_df, len(passthrough_cols), append_columns, schema
    ).toDF(*passthrough_cols, *added_schema.names)


def prepare_python_workers(df: DataFrame) -> DataFrame:
    """Apply wide-row settings to the session of ``df`` and ship this package to its workers."""
    ship_package(apply_wide_row_settings(df.sparkSession))
    return df


def build_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, data_type)
        for values, data_type in zip(columns, schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema)


def get_list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build a list array whose element ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the ``(start, end)`` offsets of each run of consecutive equal values."""
    offsets = find_run_offsets(values).tolist()
    return zip(offsets, offsets[1:])
