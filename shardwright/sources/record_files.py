"""Reading TFRecord files from storage by byte range, so that no file has to fit in memory."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shardwright.formats import tfrecord
from shardwright.formats.tfrecord import FRAMING_BYTES, HEADER_BYTES
from shardwright.sources.trees import FolderTree, repartition_evenly
from shardwright.storage import Folder
from shardwright.tasks import (
    Batches,
    BatchStep,
    make_io_starmap,
    map_steps,
    row_step,
    batch_by_size,
    column_to_list,
)

# Files are read in chunks of about this size, aligned to frame boundaries.
PIECE_BYTES = 8 << 20
# Files larger than this are split across tasks, at the cost of an extra scan of their frame headers.
TASK_BYTES = 512 << 20

_FIRST_FRAME_GUESS_BYTES = 1 << 20


def map_file_chunks(
    tree: FolderTree, step: BatchStep, first_only: bool, whole_files: bool
) -> DataFrame:
    """Run ``step`` on the ``content`` of each chunk of each file.

    Rows also carry ``_first_idx`` and ``_start``, the record index and byte offset of the chunk's
    first frame within its file.
    """
    splits = tree.rows.selectExpr(
        "*", "0L AS _first_idx", "0L AS _start", "size_bytes AS _end"
    )
    is_large_file = col("size_bytes") > TASK_BYTES
    # Splitting starts a Python step in every task, even if there are no files to split.
    if not (first_only or whole_files or splits.where(is_large_file).isEmpty()):
        split_step = row_step(
            partial(_compute_file_splits, tree.root, TASK_BYTES),
            ["rel_path", "size_bytes"],
            "_first_idx bigint, _start bigint, _end bigint",
        )
        large_file_splits = map_steps(
            repartition_evenly(splits.where(is_large_file)), split_step
        )
        splits = splits.where(~is_large_file).unionByName(large_file_splits)
    piece_bytes = (
        min(PIECE_BYTES, _FIRST_FRAME_GUESS_BYTES) if first_only else PIECE_BYTES
    )
    read_step = row_step(
        partial(_read_file_split, tree.root, piece_bytes, first_only),
        ["rel_path", "_first_idx", "_start", "_end"],
        "_first_idx bigint, _start bigint, content binary",
        drop=["_end"],
        call_each=make_io_starmap(tree.spark, tree.root),
    )
    return map_steps(repartition_evenly(splits), read_step, step)


def _compute_file_splits(
    root: Folder, task_bytes: int, rel_path: str, size: int
) -> Iterator[tuple]:
    file = root.open(rel_path)
    if file is None:
        yield 0, 0, size
        return
    with file:
        first_idx = start = 0
        for index, (_, end, error) in enumerate(
            tfrecord.scan_frames_in_file(file, size)
        ):
            if error or end == size or end - start >= task_bytes:
                yield first_idx, start, end
                first_idx, start = index + 1, end


def _read_file_split(
    root: Folder,
    piece_bytes: int,
    first_only: bool,
    path: str,
    index: int,
    start: int,
    end: int,
) -> Iterator[tuple]:
    """Read a split in chunks, each holding the frames with headers in its first ``piece_bytes``."""
    while True:
        content = root.read(path, start, min(piece_bytes, end - start))
        if content is None or len(content) < piece_bytes:
            yield index, start, content
            return
        num_frames = 0
        for _, frame_end, error in tfrecord.scan_frames_in_bytes(content, end - start):
            num_frames += 1
            if first_only or frame_end + HEADER_BYTES > piece_bytes:
                break
        if frame_end > piece_bytes:
            content += (
                root.read(path, start + piece_bytes, frame_end - piece_bytes) or b""
            )
        yield index, start, content[:frame_end]
        index = index + num_frames
        start = start + frame_end
        if first_only or error or start == end:
            return


def map_frames_at(
    rows: DataFrame, root: Folder, path: str, offset: str, func: Callable, schema: str
) -> DataFrame:
    """Apply ``func`` to the frame at each row's ``path`` and ``offset``, adding the result columns.

    Rows must include the frame's ``record_length``. Partitioning and row order are preserved.
    """
    call_each = make_io_starmap(rows.sparkSession, root)

    def read_batches(batches: Batches):
        for batch in batches:
            locations = zip(
                *(
                    column_to_list(batch[name])
                    for name in (path, offset, "record_length")
                )
            )
            frame_groups = call_each(
                partial(_read_contiguous_frames, root),
                _coalesce_adjacent_frames(locations),
            )
            frames = enumerate(chain.from_iterable(frame_groups))
            yield from batch_by_size(
                batch, ((i, len(frame), func(frame)) for i, frame in frames)
            )

    return map_steps(rows, BatchStep(read_batches, schema))


def _coalesce_adjacent_frames(
    locations: Iterable[tuple[str, int, int]],
) -> list[tuple[str, int, list[int]]]:
    """Group contiguous frames of a file into ranges that can each be fetched in a single read."""
    ranges, prev_end = [], None
    for path, offset, length in locations:
        if (path, offset) != prev_end or offset - ranges[-1][1] >= PIECE_BYTES:
            ranges.append((path, offset, []))
        ranges[-1][2].append(length)
        prev_end = path, offset + length + FRAMING_BYTES
    return ranges


def _read_contiguous_frames(
    root: Folder, path: str, start: int, lengths: list[int]
) -> Iterator[bytes]:
    buffer = io.BytesIO(
        root.read(path, start, sum(lengths) + FRAMING_BYTES * len(lengths)) or b""
    )
    for length in lengths:
        frame = buffer.read(length + FRAMING_BYTES)
        if len(frame) != length + FRAMING_BYTES or not frame.startswith(
            tfrecord.encode_header(length)
        ):
            raise OSError(f"{root}/{path} changed while the job was reading it")
        yield frame
