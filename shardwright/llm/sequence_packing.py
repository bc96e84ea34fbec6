"""Pack tokenized documents into training sequences using online, bounded-space bin packing.

Each task keeps a fixed number of windows (bins) open and assigns each document to the best fit. If
none has enough capacity, the fullest is emitted and a new one is opened (Csirik and Johnson, 2001).
Windows that are still open at the end, and any that were evicted while underfilled, are merged
across tasks in groups of bounded size.

Documents are packed within their input partition, so only the leftover windows are shuffled.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import chain, count, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    bit_count,
    broadcast,
    col,
    concat,
    count_if,
    expr,
    inline,
    lit,
    spark_partition_id,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from shardwright.llm.batches import (
    lengths_to_offsets,
    prepare_python_workers,
    pieces,
    text_or_empty,
    with_arrow_columns,
)
from shardwright.llm.text_encoder import TextEncoder
from shardwright.operators.examples import features_from_columns
from shardwright.operators.numbering import (
    assign_shards,
    count_shard_records,
    require_positive,
)
from shardwright.plans.pack import SHARD_SUFFIX
from shardwright.plans.shard_plan import ShardPlan
from shardwright.scratch import materialize_measured
from shardwright.sinks.shards import partition_and_sort_by_shard
from shardwright.storage import Location
from shardwright.tasks import BATCH_BYTES, Batches, column_to_list

# Target number of leftover windows per merge task.
WINDOWS_PER_MERGE = 1024
# An emitted window with more than this fraction of its capacity unused is also a leftover.
MAX_LEFTOVER_FRACTION = 1 / 32

_PIECE_TYPE = pa.struct(
    dict.fromkeys(["doc_id", "start", "length", "doc_tokens", "offset"], pa.int64())
)
_WINDOW_TYPE = pa.struct(
    {
        "serial": pa.int64(),
        "is_open": pa.bool_(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
    }
)
_REMAINING_CAPACITY_KEY = attrgetter("room")
_TRAINING_COLUMNS = ("sequence_id", "n_tokens", "positions", "input_ids")


@dataclass(frozen=True)
class PackingOptions:
    """Packing limits: at most ``length`` tokens per sequence and ``open_windows`` windows per task.

    A document longer than ``length`` is split into full sequences and a remainder. Other documents
    are split only to fill a window that would otherwise need more than ``max_padding`` padding
    tokens. Set ``max_padding`` to ``length`` to keep them intact.
    """

    length: int = 2048
    open_windows: int = 64
    max_padding: int = 16

    def __post_init__(self):
        require_positive(length=self.length, open_windows=self.open_windows)
        if self.max_padding < 0:
            raise ValueError("max_padding must not be negative")


@dataclass(frozen=True)
class PackedSequences:
    """The result of sequence packing.

    ``sequences`` has the columns ``sequence_id`` (consecutive from 0), ``n_tokens``, ``ids`` and
    ``pieces``. ``ids`` holds the unpadded token ids as bytes of dtype ``id_type``. Each piece has a
    ``doc_id``, its ``start`` and ``length`` within that document's ``doc_tokens`` tokens, and its
    ``offset`` in the sequence.
    """

    sequences: DataFrame
    id_type: str
    length: int

    def pieces(self) -> DataFrame:
        """Return one row per piece, with ``sequence_id`` and ``ids`` as 32-bit little-endian bytes."""
        id_type = self.id_type
        itemsize = np.dtype(self.id_type).itemsize

        def to_uint32_bytes(packed_ids: pa.Array) -> list:
            arrays = (
                np.frombuffer(content, id_type)
                for content in column_to_list(packed_ids)
            )
            return [[ids.astype("<u4").tobytes() for ids in arrays]]

        piece_ids = substring(
            "ids", col("offset") * itemsize + 1, col("length") * itemsize
        )
        pieces_df = self.sequences.select("sequence_id", "ids", inline("pieces"))
        return with_arrow_columns(pieces_df, piece_ids, to_uint32_bytes, "ids binary")

    def padded(self, pad_id: int, except_powers_of_two: bool = False) -> DataFrame:
        """Return training rows with ``input_ids`` and ``positions``, which reset at each piece.

        Both are padded to the full length, with padding starting at ``n_tokens``. For trainers that
        batch by length, ``except_powers_of_two`` leaves sequences of power-of-two length unpadded.
        """
        return self._padded(self.sequences, pad_id, except_powers_of_two).select(
            *_TRAINING_COLUMNS
        )

    def write_shards(
        self, output: Location, pad_id: int, shard_size: int, prefix: str = ""
    ) -> DataFrame:
        """Write the :meth:`padded` rows in order as Examples, into full TFRecord shards.

        Token ids are shuffled once, before padding. Returns each ``sequence_id`` with its
        ``shard``, ``pos`` and ``shard_offset``. No files are written if there are no sequences.
        """
        n_sequences = self.sequences.count()

        def with_shard_columns(rows: DataFrame) -> DataFrame:
            assigned_df = assign_shards(
                rows, "sequence_id", shard_size, prefix, SHARD_SUFFIX
            )
            return count_shard_records(assigned_df, shard_size, n_sequences)

        padded_df = self._padded(
            partition_and_sort_by_shard(with_shard_columns(self.sequences)),
            pad_id,
            False,
        )
        features = features_from_columns(
            padded_df.select(*_TRAINING_COLUMNS).schema, {}
        )
        assignments_df = with_shard_columns(
            padded_df.sparkSession.range(n_sequences).toDF("sequence_id")
        )
        examples_df = padded_df.select(
            *assignments_df.columns, features.alias("features")
        )
        written_df = (
            ShardPlan(assignments_df, lambda _: examples_df, []).publish(output).written
        )
        return written_df.select("sequence_id", "shard", "pos", "shard_offset")

    def _padded(
        self, rows: DataFrame, pad_id: int, except_powers_of_two: bool
    ) -> DataFrame:
        id_type = self.id_type

        def unpack_ids(packed_ids: pa.Array) -> list:
            return [
                [
                    np.frombuffer(ids, id_type).astype(np.int32)
                    for ids in column_to_list(packed_ids)
                ]
            ]

        skip_padding = lit(except_powers_of_two) & (bit_count("n_tokens") == 1)
        pad_length = (
            when(skip_padding, 0).otherwise(self.length - col("n_tokens")).cast("int")
        )
        positions = expr(
            "flatten(transform(pieces, piece -> sequence(0, int(piece.length) - 1)))"
        )
        return with_arrow_columns(
            rows, col("ids"), unpack_ids, "ids array<int>"
        ).withColumns(
            {
                "positions": concat(positions, array_repeat(lit(0), pad_length)),
                "input_ids": concat("ids", array_repeat(lit(pad_id), pad_length)),
            }
        )


def pack_sequences(
    docs: DataFrame,
    encoder: TextEncoder,
    end_id: int,
    options: PackingOptions = PackingOptions(),
) -> PackedSequences:
    """Tokenize each ``text`` in full, append ``end_id``, and pack every token into one sequence.

    At most one sequence needs more than ``max_padding`` padding tokens. Which documents share a
    sequence depends on how ``docs`` is partitioned, so the result is materialized to keep it stable.

    Each row is a separate document, even if its ``doc_id`` is null or duplicated. A null or empty
    text yields only ``end_id``. Other columns are ignored, and empty input produces no sequences.
    """
    spark = docs.sparkSession
    id_type = "<u2" if max(encoder.largest_id, end_id) < 1 << 16 else "<u4"
    pack_fn = partial(
        _pack_texts, spark.sparkContext.broadcast(encoder), id_type, end_id, options
    )
    texts_df = prepare_python_workers(docs).select(
        col("doc_id").cast("long"), text_or_empty()
    )
    window_schema = from_arrow_type(_WINDOW_TYPE)
    closed_dfs = []
    windows_df = texts_df.mapInArrow(pack_fn, window_schema)
    while True:
        windows_df = windows_df.withColumn(
            "task", lit(len(closed_dfs) << 32) + spark_partition_id()
        )
        materialized_df, n_open = materialize_measured(windows_df, count_if("is_open"))
        closed_dfs.append(materialized_df.where("NOT is_open"))
        if not n_open:
            sequences_df = _assign_sequence_ids(reduce(DataFrame.unionAll, closed_dfs))
            return PackedSequences(sequences_df, id_type, options.length)
        n_tasks = math.ceil(n_open / WINDOWS_PER_MERGE)
        merge_fn = partial(_merge_leftovers, id_type, options, n_tasks == 1)
        windows_df = (
            materialized_df.where("is_open")
            .repartition(n_tasks)
            .mapInArrow(merge_fn, window_schema)
        )


class DocumentPiece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


@dataclass
class OpenWindow:
    room: int
    pieces: list[DocumentPiece] = field(default_factory=list)

    def take(self, piece: DocumentPiece) -> DocumentPiece | None:
        """Append as much of ``piece`` as fits and return the remainder, if any."""
        doc_id, start, doc_tokens, ids = piece
        n_added = min(len(ids), self.room)
        self.pieces.append(
            DocumentPiece(doc_id, start, doc_tokens, ids[:n_added].copy())
        )
        self.room -= n_added
        return (
            DocumentPiece(doc_id, start + n_added, doc_tokens, ids[n_added:])
            if n_added < len(ids)
            else None
        )


class BestFitPacker:
    """Best-fit bin packer with at most ``max_open_windows`` open ``windows``, sorted fullest first."""

    def __init__(self, options: PackingOptions, max_open_windows: float):
        self._options = options
        self._limit = max_open_windows
        self.windows: list[OpenWindow] = []

    def place(self, piece: DocumentPiece | None) -> Iterator[OpenWindow]:
        """Pack ``piece`` and yield any windows that are filled or evicted as a result."""
        while piece:
            best_fit_index = bisect_left(
                self.windows, len(piece.ids), key=_REMAINING_CAPACITY_KEY
            )
            if best_fit_index < len(self.windows):
                window = self.windows.pop(best_fit_index)
            elif (
                len(self.windows) < self._limit
                or len(piece.ids) >= self._options.length
            ):
                window = OpenWindow(self._options.length)
            elif self.windows[0].room > self._options.max_padding:
                window = self.windows.pop(0)
            else:
                yield self.windows.pop(0)
                continue
            piece = window.take(piece)
            if window.room:
                insort(self.windows, window, key=_REMAINING_CAPACITY_KEY)
            else:
                yield window

    def drain(self) -> Iterator[OpenWindow]:
        """Yield all but one window, moving tokens from the emptiest into any that are underfilled."""
        while len(self.windows) > 1:
            fullest = self.windows[0]
            emptiest = self.windows[-1]
            if fullest.room <= self._options.max_padding:
                yield self.windows.pop(0)
                continue
            piece = emptiest.pieces.pop()
            emptiest.room += len(piece.ids)
            if remainder := fullest.take(piece):
                emptiest.take(remainder)
            elif not emptiest.pieces:
                self.windows.pop()


def _pack_texts(
    encoder: Broadcast,
    id_type: str,
    end_id: int,
    options: PackingOptions,
    batches: Batches,
) -> Batches:
    def iter_documents() -> Iterator[DocumentPiece]:
        for chunk in pieces(batches, "text"):
            ids, offsets = encoder.value.encode(chunk["text"])
            ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
            offsets = (offsets + np.arange(len(offsets))).tolist()
            for doc_id, start, end in zip(
                chunk["doc_id"].to_pylist(), offsets, offsets[1:]
            ):
                yield DocumentPiece(doc_id, 0, end - start, ids[start:end])

    packer = BestFitPacker(options, options.open_windows)
    emitted_windows = chain.from_iterable(map(packer.place, iter_documents()))
    yield from _windows_to_batches(
        emitted_windows, options, options.length * MAX_LEFTOVER_FRACTION
    )
    yield from _windows_to_batches(packer.windows, options, -math.inf)


def _merge_leftovers(
    id_type: str, options: PackingOptions, is_last: bool, batches: Batches
) -> Batches:
    """Repack the pieces of leftover windows, longest first, leaving at most one window open."""

    def iter_pieces() -> Iterator[DocumentPiece]:
        for window in chain.from_iterable(batch.to_pylist() for batch in batches):
            ids = np.frombuffer(window["ids"], id_type)
            for doc_id, start, length, doc_tokens, offset in map(
                dict.values, window["pieces"]
            ):
                yield DocumentPiece(
                    doc_id, start, doc_tokens, ids[offset : offset + length]
                )

    packer = BestFitPacker(options, math.inf)

    def iter_closed_windows() -> Iterator[OpenWindow]:
        for piece in sorted(
            iter_pieces(), key=lambda p: (-len(p.ids), p.doc_id or 0, p.start)
        ):
            yield from packer.place(piece)
        yield from packer.drain()
        if is_last and packer.windows:
            yield packer.windows.pop()

    yield from _windows_to_batches(iter_closed_windows(), options, math.inf)
    yield from _windows_to_batches(packer.windows, options, -math.inf)


def _windows_to_batches(
    windows: Iterable[OpenWindow], options: PackingOptions, max_unused: float
) -> Batches:
    """Serialize windows to Arrow record batches.

    Windows with more than ``max_unused`` free slots stay open. The rest are numbered consecutively.
    """
    serial_counter = count()

    def to_row(window: OpenWindow) -> tuple:
        is_open = window.room > max_unused
        serial = None if is_open else next(serial_counter)
        offset, piece_metadata = 0, []
        for doc_id, start, doc_tokens, ids in window.pieces:
            piece_metadata.append((doc_id, start, len(ids), doc_tokens, offset))
            offset += len(ids)
        return (
            serial,
            is_open,
            offset,
            b"".join(piece.ids for piece in window.pieces),
            piece_metadata,
        )

    rows = map(to_row, windows)
    while batch_rows := list(islice(rows, BATCH_BYTES // (4 * options.length) + 1)):
        yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, _WINDOW_TYPE))


def _assign_sequence_ids(closed_df: DataFrame) -> DataFrame:
    """Assign consecutive sequence ids in task order, collecting only one count per task."""
    counts = closed_df.groupBy("task").count().toArrow().sort_by("task")
    task_offsets = pa.table(
        {"task": counts["task"], "before": lengths_to_offsets(counts["count"])[:-1]}
    )
    return closed_df.join(
        broadcast(closed_df.sparkSession.createDataFrame(task_offsets)), "task"
    ).selectExpr("before + serial AS sequence_id", "n_tokens", "ids", "pieces")
