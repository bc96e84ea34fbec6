"""Utilities for running per-file Python functions on Arrow batches inside Spark tasks."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from importlib import resources
from itertools import chain, islice, starmap
from time import perf_counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shardwright.scratch import process_scoped_folder
from shardwright.session import apply_wide_row_settings, is_local
from shardwright.storage import Folder, publishing

# A row of file names can expand to megabytes, so output batches are limited by size.
BATCH_BYTES = 4 << 20
# Small rows use many times their size in memory during a step, so the row count is limited too.
BATCH_ROWS = 512
MAX_CONCURRENT_REQUESTS = 8
# Dispatching a call to a thread costs about 0.2 ms of CPU, which is not worthwhile for fast calls.
SLOW_CALL_THRESHOLD_SECONDS = 0.0005

Batches = Iterator[pa.RecordBatch]

_MAX_DEDUP_KEYS = 100_000
_CONNECTION_SETUP_SECONDS = 0.05

_shipped_contexts: weakref.WeakSet = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, once per application."""
    context = spark.sparkContext
    with _ship_lock:
        if context in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as zip_file:
            for name, source in _iter_module_sources(
                resources.files(__package__), __package__
            ):
                zip_file.writestr(name, source)
        folder, name = process_scoped_folder(spark, "code"), f"{__package__}-tasks.zip"
        with publishing(folder) as publisher:
            publisher.put(name, buffer.getvalue())
        context.addPyFile(str(folder / name))
        _shipped_contexts.add(context)


def _iter_module_sources(package, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


class BatchStep(NamedTuple):
    """A transformation that adds the columns declared in ``returns`` and removes those in ``drop``.

    ``function`` takes a task's batches. It yields pairs of input rows (a batch, or a selection
    from one) and the values of each new column for those rows.
    """

    function: Callable[[Batches], Iterable[tuple[pa.RecordBatch, Sequence]]]
    returns: str = ""
    drop: Sequence[str] = ()


def row_step(
    function: Callable[..., Iterable[tuple]],
    input_columns: Sequence[str],
    returns: str = "",
    drop: Sequence[str] = (),
    call_each: Callable = starmap,
) -> BatchStep:
    """Build a step that calls ``function`` on the ``input_columns`` of each row.

    Every tuple it yields becomes an output row. If it reads or writes files, get ``call_each``
    from :func:`make_io_starmap`.
    """

    def run(batches: Batches):
        for batch in batches:
            outputs = call_each(
                function, zip(*(column_to_list(batch[name]) for name in input_columns))
            )
            results = (
                (index, _size(row), row)
                for index, output in enumerate(outputs)
                for row in output
            )
            yield from batch_by_size(batch.drop_columns(list(drop)), results)

    return BatchStep(run, returns, drop)


def map_steps(
    rows: DataFrame, *steps: BatchStep, thin_by: str | None = None
) -> DataFrame:
    """Run the steps in one ``mapInArrow``, so that data does not return to the JVM between them.

    If ``thin_by`` is set, each task does a best-effort deduplication on that column. This needs no
    shuffle and avoids reprocessing heavily duplicated files. The caller must still drop the
    remaining duplicates.
    """
    ship_package(apply_wide_row_settings(rows.sparkSession))
    fields, stages = rows.schema.fields, []
    for step in steps:
        added_schema = (
            StructType.fromDDL(step.returns) if step.returns else StructType()
        )
        kept_fields = [
            field
            for field in fields
            if field.name not in (*step.drop, *added_schema.names)
        ]
        stages.append(
            partial(
                _append_columns,
                step.function,
                StructType(kept_fields).names,
                to_arrow_schema(added_schema),
            )
        )
        fields = kept_fields + added_schema.fields

    def run(batches: Batches) -> Batches:
        batches = _deduplicate_batches(batches, thin_by) if thin_by else batches
        for stage in stages:
            batches = stage(_slice_batches(batches))
        return batches

    return rows.mapInArrow(run, StructType(fields).toNullable())


def _slice_batches(batches: Batches) -> Batches:
    """Split batches into zero-copy slices of 1 to :data:`BATCH_ROWS` rows."""
    for batch in batches:
        for start in range(0, len(batch), BATCH_ROWS):
            yield batch.slice(start, BATCH_ROWS)


def _append_columns(
    function: Callable, kept: list[str], added: pa.Schema, batches: Batches
) -> Batches:
    for input_batch, columns in function(batches):
        arrays = [
            pa.array(values, dtype)
            for values, dtype in zip(columns, added.types, strict=True)
        ]
        yield pa.record_batch(
            input_batch.select(kept).columns + arrays, names=kept + added.names
        )


def _deduplicate_batches(batches: Batches, key: str) -> Batches:
    seen = set()
    for batch in batches:
        if len(seen) > _MAX_DEDUP_KEYS:
            seen.clear()
        unseen = {
            value: index
            for index, value in enumerate(column_to_list(batch[key]))
            if value not in seen
        }
        seen.update(unseen)
        yield (
            batch
            if len(unseen) == len(batch)
            else batch.take(pa.array(unseen.values(), pa.int64()))
        )


def column_to_list(column: pa.Array) -> list:
    """Convert like ``to_pylist``, but much faster for string, binary and non-null int64 columns."""
    is_non_null_int64 = column.type == pa.int64() and not column.null_count
    if is_non_null_int64 or column.type in (pa.string(), pa.binary()):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def batch_by_size(
    input_batch: pa.RecordBatch, results: Iterable[tuple[int, int, tuple]]
):
    """Group ``(input row index, size in bytes, new values)`` into :class:`BatchStep` output."""
    indices, rows, total_bytes = [], [], 0
    for index, size, row in results:
        indices.append(index)
        rows.append(row)
        total_bytes += size
        if total_bytes >= BATCH_BYTES:
            yield input_batch.take(indices), list(zip(*rows))
            indices, rows, total_bytes = [], [], 0
    if rows:
        yield input_batch.take(indices), list(zip(*rows))


def make_io_starmap(spark: SparkSession, folder: Folder) -> Callable:
    """Return a ``starmap`` for calls that do I/O on ``folder``.

    Calls run concurrently on slow storage, since small files are bound by latency, not bandwidth.
    """
    return starmap if folder.is_mounted and is_local(spark) else _AdaptiveStarmap()


class _AdaptiveStarmap:
    """Runs a task's calls sequentially until they prove slow on average, then concurrently."""

    def __init__(self):
        self._spare_seconds = _CONNECTION_SETUP_SECONDS

    def __call__(
        self, function: Callable, arg_tuples: Iterable[tuple]
    ) -> Iterator[Iterable]:
        arg_tuples = iter(arg_tuples)
        while self._spare_seconds > 0 and (args := next(arg_tuples, None)) is not None:
            start_time = perf_counter()
            results = _prefetch_first_result(function, args)
            self._spare_seconds += SLOW_CALL_THRESHOLD_SECONDS - (
                perf_counter() - start_time
            )
            yield results
        yield from _concurrent_starmap(function, arg_tuples)


def _concurrent_starmap(
    function: Callable[..., Iterable], arg_tuples: Iterable[tuple]
) -> Iterator[Iterable]:
    """Yield results in input order, prefetching only the first result of the next few calls."""
    with ThreadPoolExecutor(MAX_CONCURRENT_REQUESTS) as pool:
        pending = deque()
        for args in arg_tuples:
            pending.append(pool.submit(_prefetch_first_result, function, args))
            if len(pending) == MAX_CONCURRENT_REQUESTS:
                yield pending.popleft().result()
        yield from (future.result() for future in pending)


def _prefetch_first_result(
    function: Callable[..., Iterable], values: tuple
) -> Iterable:
    results = iter(function(*values))
    return chain(list(islice(results, 1)), results)


def _size(row: tuple) -> int:
    size = 64
    for value in row:
        if isinstance(value, (bytes, str)):
            size += len(value)
        elif isinstance(value, np.ndarray):
            size += value.nbytes
    return size
