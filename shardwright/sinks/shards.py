"""Writing TFRecord shards and their manifests."""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import repeat

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, concat_ws, count, lead, lit, pmod

from shardwright.formats import manifest, tfrecord
from shardwright.functions.paths import get_top_level_folder
from shardwright.operators.examples import encode_examples
from shardwright.scratch import materialize_measured, get_shared_folder
from shardwright.session import task_count
from shardwright.storage import Folder, Location, Publisher, publishing
from shardwright.tasks import (
    Batches,
    BatchStep,
    make_io_starmap,
    map_steps,
    row_step,
    column_to_list,
)

POSITION_COLUMNS = "pos bigint, shard_offset bigint, record_length bigint"

_PAYLOAD_COLUMNS = ("frame", "record", "features")
_CONTROL_COLUMNS = ("shard", "shard_records", "ends_shard", "pos", "source")
_PENDING_FILES_COLUMN = "_held array<struct<draft: string, rel_path: string>>"
_MAX_BUFFER_BYTES = 16 << 20


def write_tfrecords(rows: DataFrame, output: Location) -> DataFrame:
    """Write one TFRecord file per ``shard``, with records ordered by ``pos``.

    The payload column is a serialized ``frame``, raw ``record`` bytes, or ``features`` to encode.
    If there is a ``source`` column, a manifest of its values is published after each shard.
    """
    # Append a sentinel row to each partition so the task can tell that its input is complete.
    num_tasks = task_count(rows.sparkSession)
    sentinels = rows.sparkSession.range(num_tasks).selectExpr(
        "int(id) AS _task", "true AS ends_shard"
    )
    combined = _with_task_id(rows.drop("ends_shard")).unionByName(
        sentinels, allowMissingColumns=True
    )
    partitioned = combined.repartitionById(num_tasks, "_task").drop("_task")
    written = write_sorted_shards(
        partitioned.sortWithinPartitions(asc_nulls_last("shard"), "pos"), output
    )
    return written.where("ends_shard IS NULL").drop("ends_shard")


def write_manifests(rows: DataFrame, output: Location) -> DataFrame:
    """Write only the manifests, from ``shard``, ``pos`` and ``source``."""
    return write_tfrecords(with_shard_records(rows.drop(*_PAYLOAD_COLUMNS)), output)


def with_shard_records(rows: DataFrame) -> DataFrame:
    """Add ``shard_records``, the row count per ``shard``, unless the column already exists."""
    if "shard_records" in rows.columns:
        return rows
    return rows.withColumn(
        "shard_records", count("*").over(Window.partitionBy("shard"))
    )


def partition_and_sort_by_shard(rows: DataFrame) -> DataFrame:
    """Partition by shard and sort by ``pos``. The sort spills, so shards need not fit in memory."""
    return (
        _repartition_by_shard(rows).drop("_task").sortWithinPartitions("shard", "pos")
    )


def merge_and_sort_by_shard(
    rows: DataFrame, companions: DataFrame | None = None, thin: bool = False
) -> DataFrame:
    """Like :func:`partition_and_sort_by_shard`, but also deduplicate and left join ``companions``.

    The key is ``(shard, pos)``. Both sides share a single shuffle and may contain duplicates. If a
    row may be heavily duplicated, set ``thin`` to reduce duplicates map-side, before the shuffle.
    """
    combined, companion_cols = rows.withColumn("_is_companion", lit(False)), []
    if companions is not None:
        companion_cols = companions.drop(*rows.columns).columns
        flagged = companions.withColumn("_is_companion", lit(True))
        combined = combined.unionByName(flagged, allowMissingColumns=True)
    if thin:
        keyed = combined.withColumn(
            "_key", concat_ws(" ", "shard", "pos", "_is_companion")
        )
        combined = map_steps(keyed, thin_by="_key")
    window = Window.partitionBy("shard", "pos", "_task").orderBy("_is_companion")
    is_last_left_row = ~col("_is_companion") & lead("_is_companion", 1, True).over(
        window
    )
    return (
        _repartition_by_shard(combined)
        .withColumns(
            {"_stays": is_last_left_row}
            | {c: lead(c).over(window) for c in companion_cols}
        )
        .where("_stays")
        .select(*rows.columns, *companion_cols)
        .sortWithinPartitions("shard", "pos")
    )


def _repartition_by_shard(rows: DataFrame) -> DataFrame:
    return _with_task_id(rows).repartitionById(task_count(rows.sparkSession), "_task")


def _with_task_id(rows: DataFrame) -> DataFrame:
    """Add ``_task``, round-robin by ``shard_id`` if present, which skews less than hashing names."""
    has_shard_id = "shard_id" in rows.columns
    partition_key = (
        F.hash(get_top_level_folder("shard")) + col("shard_id")
        if has_shard_id
        else F.hash("shard")
    )
    return rows.withColumn(
        "_task", pmod(partition_key, lit(task_count(rows.sparkSession))).cast("int")
    )


def write_sorted_shards(rows: DataFrame, output: Location) -> DataFrame:
    """Like :func:`write_tfrecords`, for rows already grouped by shard and sorted by ``pos``.

    Rows with a null record are not assigned a position. The result contains each written record's
    actual ``pos``, ``shard_offset`` and ``record_length``.

    A task cannot distinguish executor loss from the end of its input, so rows should mark where a
    shard ends: with the expected count in ``shard_records``, or with ``ends_shard`` on its last row
    or on a later row without a record. The shard is then streamed to its final path and published
    at that row, and a count mismatch or missing end marker fails the task. Otherwise shards are
    staged as drafts, and each task's last shard is published only after the task has succeeded.
    """
    payload_col = next(
        (name for name in _PAYLOAD_COLUMNS if name in rows.columns), None
    )
    apply_step = encode_examples if payload_col == "features" else map_steps
    call_each = make_io_starmap(rows.sparkSession, Folder(output))
    with publishing(output, get_shared_folder(rows.sparkSession)) as publisher:
        has_manifest = "source" in rows.columns
        has_end_marker = "ends_shard" in rows.columns
        open_shard = partial(
            _ShardWriter, publisher, has_manifest, has_end_marker, _MAX_BUFFER_BYTES
        )
        write = partial(_write_shards, open_shard, payload_col is not None, call_each)
        step = BatchStep(
            write,
            f"{POSITION_COLUMNS}, {_PENDING_FILES_COLUMN}",
            (*_PAYLOAD_COLUMNS, "shard_records"),
        )
        written, num_pending = materialize_measured(
            apply_step(rows, step), count("_held")
        )
        if num_pending:
            pending = written.where("_held IS NOT NULL").select("_held")
            publish_step = row_step(
                partial(_publish_pending, publisher), ["_held"], call_each=call_each
            )
            map_steps(pending, publish_step).write.format("noop").mode("append").save()
    return written.where("_held IS NULL").drop("_held")


def _write_shards(
    open_shard: Callable, has_records: bool, call_each: Callable, batches: Batches
):
    """Write shards and yield each row's position, plus a row of drafts if a shard is left open."""
    shard: _ShardWriter | None = None
    for batch in batches:
        names, *columns = (
            _column_values_or_nulls(batch, name) for name in _CONTROL_COLUMNS
        )
        frames = (
            _encode_frames(batch)
            if has_records
            else [None if n is None else b"" for n in names]
        )
        positions, completed = [], []
        for frame, name, expected_count, is_end, pos, source in zip(
            frames, names, *columns
        ):
            if frame is not None and (shard is None or shard.name != name):
                if shard and not shard.is_ended:
                    completed.append(shard)
                shard = open_shard(name, expected_count)
            positions.append(
                (None, None, None) if frame is None else shard.add(pos, frame, source)
            )
            if shard and not shard.is_ended and (is_end or shard.is_full):
                shard.is_ended = True
                completed.append(shard)
        list(call_each(_publish, zip(completed)))
        yield batch, [*zip(*positions), [None] * len(batch)]
    if shard and not shard.is_ended:
        yield batch[:1], [[None], [None], [None], [shard.close()]]


def _column_values_or_nulls(batch: pa.RecordBatch, name: str) -> Iterable:
    return (
        column_to_list(batch[name])
        if name in batch.column_names
        else repeat(None, len(batch))
    )


def _publish(shard: _ShardWriter) -> tuple:
    shard.publish()
    return ()


def _publish_pending(publisher: Publisher, held: list[dict]):
    for file in held:
        # On a task retry, some drafts may already have been published.
        if not publisher.is_published(**file):
            publisher.publish(**file)
    yield ()


def _encode_frames(batch: pa.RecordBatch) -> list[bytes | None]:
    if "frame" in batch.column_names:
        return column_to_list(batch["frame"])
    return tfrecord.frame_records(column_to_list(batch["record"]))


class _ShardWriter:
    """Writer for one shard. Small shards are buffered in memory and uploaded in one request."""

    def __init__(
        self,
        publisher: Publisher,
        has_manifest: bool,
        has_end_marker: bool,
        max_buffer_bytes: int,
        name: str,
        expected_count: int | None,
    ):
        self.name, self.is_ended = name, False
        self._publisher = publisher
        self._planned = expected_count
        self._has_known_end = has_end_marker or expected_count is not None
        self._bytes_in_memory = max_buffer_bytes
        self._file: ExitStack | None = None
        self._sources: list[str | None] | None = [] if has_manifest else None
        self._draft, self._stream = None, io.BytesIO()
        self._count = self._size = 0
        self._last_order = -math.inf

    @property
    def is_full(self) -> bool:
        return self._count == self._planned

    def add(
        self, sort_key: int, frame: bytes, source: str | None
    ) -> tuple[int, int, int | None]:
        """Append a frame and return its position, offset and record length."""
        if sort_key <= self._last_order:
            raise ValueError(
                f"places in shard {self.name!r} repeat or are out of order"
            )
        if self.is_full:
            raise ValueError(
                f"shard {self.name!r} has more than {self._planned} planned records"
            )
        if self.is_ended:
            raise ValueError(f"shard {self.name!r} goes on after its end")
        position = (
            self._count,
            self._size,
            len(frame) - tfrecord.FRAMING_BYTES if frame else None,
        )
        self._count, self._size, self._last_order = (
            self._count + 1,
            self._size + len(frame),
            sort_key,
        )
        if self._sources is not None:
            self._sources.append(source)
        if self._size > self._bytes_in_memory and self._file is None:
            self._leave_memory()
        self._stream.write(frame)
        return position

    def _leave_memory(self) -> None:
        buffered, self._file = self._stream.getvalue(), ExitStack()
        if self._has_known_end:
            stream = self._publisher.creating(self.name)
        else:
            self._draft, stream = self._publisher.new_draft()
        self._stream = self._file.enter_context(stream)
        self._stream.write(buffered)

    def _require_whole(self) -> None:
        if self._planned not in (None, self._count):
            raise ValueError(
                f"shard {self.name!r} has {self._count} of {self._planned} records"
            )

    def _files_in_memory(self) -> Iterator[tuple[str, bytes]]:
        if self._file is None and self._size:
            yield self.name, self._stream.getvalue()
        if self._sources is not None:
            yield manifest.get_manifest_path(self.name), manifest.render(
                self.name, self._sources
            )

    def publish(self) -> None:
        """Publish the shard, and then its manifest."""
        self._require_whole()
        if self._file is not None:
            self._file.close()
        if self._draft is not None:
            self._publisher.publish(self._draft, self.name)
        for rel_path, content in self._files_in_memory():
            self._publisher.put(rel_path, content)

    def close(self) -> list[tuple[str, str]]:
        """Stage the shard and its manifest, and return ``(draft, path)`` pairs in publish order."""
        self._require_whole()
        if self._has_known_end:
            raise EOFError(f"the rows of shard {self.name!r} broke off before its end")
        drafts = [
            (self._publisher.draft_of(data), path)
            for path, data in self._files_in_memory()
        ]
        if self._draft is not None:
            self._file.close()
            drafts.insert(0, (self._draft, self.name))
        return drafts
