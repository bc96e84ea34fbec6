"""Reading TFRecord files as DataFrames of frames and Examples."""

from __future__ import annotations

from collections.abc import Collection
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length, substring

from shardwright.formats import example, tfrecord
from shardwright.formats.tfrecord import FRAMING_BYTES, HEADER_BYTES
from shardwright.functions.paths import is_shard
from shardwright.operators.examples import DECODED_SCHEMA
from shardwright.operators.joins import bloom_prefilter
from shardwright.session import task_count
from shardwright.sources.record_files import map_frames_at, map_file_chunks
from shardwright.sources.trees import (
    FileTree,
    FolderTree,
    Source,
    Step,
    join_bytes,
    open_tree,
)
from shardwright.storage import Folder, Location
from shardwright.tasks import Batches, BatchStep, map_steps, column_to_list

FRAME_KEY = ("rel_path", "record_idx")

_FRAMES_PER_RANGE = 256


def read_tfrecords(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per frame of every shard, including corrupt frames, verifying both checksums.

    Columns: ``rel_path``, ``record_idx``, ``byte_offset``, ``status``, and for intact frames
    ``record_length`` and ``record``.
    """
    shards = open_tree(spark, source).where(is_shard())
    frames = read_frames(shards, keep_bytes=True).where("record_idx IS NOT NULL")
    return shards.once(frames, *FRAME_KEY).select(
        *FRAME_KEY,
        "byte_offset",
        "status",
        "record_length",
        record_in("frame").alias("record"),
    )


def record_in(frame_col: str) -> Column:
    """Extract the record payload from a column of frame bytes."""
    return substring(
        frame_col, HEADER_BYTES + 1, octet_length(frame_col) - FRAMING_BYTES
    )


def read_frames(
    tree: FileTree,
    *,
    decode: bool = False,
    names: Collection[str] | None = None,
    keep_bytes: bool = False,
    first_only: bool = False,
    whole_files: bool = False,
) -> DataFrame:
    """Split every file of ``tree`` into frames, in one Python step.

    Adds ``record_idx``, ``byte_offset``, ``status``, ``file_bytes``, and for intact frames
    ``record_length`` and the stored ``checksum``. A file without frames produces one row with null
    ``record_idx`` and status ``no_content`` or ``empty``.

    Payloads are returned only on request: ``keep_bytes`` adds each intact ``frame``, and ``decode``
    adds ``features`` (only ``names``, if given) and ``n_features``, both null for non-Examples.

    Duplicate files may produce duplicate frames; deduplicate them with :meth:`FileTree.once`. With
    ``whole_files``, each file appears exactly once, with its frames in order in a single task, and
    ``ends_file`` marks its last row.
    """
    schema = (
        "record_idx bigint, byte_offset bigint, status string, record_length bigint"
    )
    schema += (
        ", checksum bigint"
        + ", frame binary" * keep_bytes
        + f", {DECODED_SCHEMA}" * decode
    )
    schema += ", _span bigint" * whole_files

    def parse_batches(batches: Batches):
        for batch in batches:
            row_indices, *metadata, sizes, frames = _parse_frames(
                column_to_list(batch["content"]), first_only
            )
            columns = [
                *metadata,
                [frame and len(frame) - FRAMING_BYTES for frame in frames],
            ]
            columns.append(
                [frame and tfrecord.read_checksum(frame) for frame in frames]
            )
            if keep_bytes:
                columns.append(frames)
            if decode:
                columns += zip(
                    *(example.decode(tfrecord.extract_record(f), names) for f in frames)
                )
            if whole_files:
                columns.append(sizes)
            yield batch.drop_columns("content").take(row_indices), columns

    step = BatchStep(parse_batches, schema, drop=["content"])
    if isinstance(tree, FolderTree):
        file_level_cols = {
            "record_idx": expr("_first_idx + record_idx"),
            "byte_offset": expr("_start + byte_offset"),
            "file_bytes": expr("if(status = 'no_content', NULL, size_bytes)"),
        }
        frames = map_file_chunks(tree, step, first_only, whole_files)
        frames = frames.withColumns(file_level_cols).drop(
            "_first_idx", "_start", "_length"
        )
    else:
        files = tree.once(tree.read(), "rel_path") if whole_files else tree.read()
        files = files.withColumn("file_bytes", expr("bigint(octet_length(content))"))
        frames = map_steps(files, step, thin_by="rel_path")
    if not whole_files:
        return frames
    has_next_frame = (
        "status IN ('intact', 'bad_data') AND byte_offset + _span < file_bytes"
    )
    return frames.withColumn("ends_file", ~expr(has_next_frame)).drop("_span")


def read_examples(
    tree: FileTree, names: Collection[str] | None = None, **options
) -> DataFrame:
    """Decode frames and add an ``outcome``: ``ok``, ``not_example``, or the frame's error status."""
    outcome = """CASE WHEN n_features IS NOT NULL THEN 'ok'
                      WHEN status = 'intact' THEN 'not_example' ELSE status END"""
    frames = read_frames(tree, decode=True, names=names, **options)
    return frames.withColumn("outcome", expr(outcome))


def _parse_frames(contents: list[bytes | None], first_only: bool) -> list[list]:
    """Parse a batch into columns: input row, frame index, offset, status, size, bytes if intact."""
    parsed = []
    for row_idx, content in enumerate(contents):
        if not content:
            status = "no_content" if content is None else "empty"
            parsed.append((row_idx, None, None, status, None, None))
            continue
        view = memoryview(content)
        spans = islice(
            tfrecord.scan_frames_in_bytes(content), 1 if first_only else None
        )
        for record_idx, (start, end, error) in enumerate(spans):
            frame = None if error else view[start:end]
            parsed.append((row_idx, record_idx, start, error, end - start, frame))
    row_indices, record_indices, offsets, statuses, sizes, frames = map(
        list, zip(*parsed)
    )
    complete_indices = [i for i, frame in enumerate(frames) if frame]
    for i, is_intact in zip(
        complete_indices,
        tfrecord.verify_checksums([frames[i] for i in complete_indices]),
    ):
        if is_intact:
            statuses[i] = tfrecord.INTACT
        else:
            statuses[i], frames[i] = tfrecord.BAD_DATA, None
    return [row_indices, record_indices, offsets, statuses, sizes, frames]


def fetch_frames(
    tree: FileTree,
    wanted: DataFrame,
    arrange: Step | None = None,
    max_repeats: int | None = 1,
    prune: bool = True,
) -> DataFrame:
    """Add the ``frame`` bytes to rows that :func:`read_frames` found to be intact.

    Frames include their checksums, so they can be copied without recomputing them. The other
    arguments are as in :meth:`FileTree.fetch`; pruning filters by file first, and then by frame.
    """
    if isinstance(tree, FolderTree):
        partitioned = (arrange or _repartition_by_frame_range)(wanted)
        return read_frames_at(partitioned, tree.root, "rel_path", "byte_offset")
    frames = read_frames(tree.narrow_to(wanted) if prune else tree, keep_bytes=True)
    if prune:
        frames = bloom_prefilter(frames, wanted, FRAME_KEY)
    # Duplicates were reduced map-side on read, so one post-shuffle sort serves ``once`` and the join.
    frames = frames.select(*FRAME_KEY, "frame").repartition(
        task_count(tree.spark), *FRAME_KEY
    )
    return join_bytes(
        wanted, tree.once(frames, *FRAME_KEY), FRAME_KEY, arrange, max_repeats
    )


def _repartition_by_frame_range(wanted: DataFrame) -> DataFrame:
    """Repartition by short frame ranges, so each takes one read and large files cause no skew."""
    range_id = expr(f"record_idx div {_FRAMES_PER_RANGE}")
    partitioned = wanted.repartition(
        task_count(wanted.sparkSession), "rel_path", range_id
    )
    return partitioned.sortWithinPartitions(*FRAME_KEY)


def read_frames_at(
    rows: DataFrame, root: Location, path_col: str, offset_col: str
) -> DataFrame:
    """Add the ``frame`` located by each row's ``path_col``, ``offset_col`` and ``record_length``."""
    return map_frames_at(
        rows, Folder(root), path_col, offset_col, lambda frame: (frame,), "frame binary"
    )


def tree_from_written_shards(written: DataFrame, output: Location) -> FolderTree:
    """Build a downstream job's input tree from the shards a job wrote, without listing them."""
    size = F.sum(col("record_length") + FRAMING_BYTES).alias("size_bytes")
    return FolderTree(
        written.groupBy(col("shard").alias("rel_path")).agg(size), Folder(output)
    )


def read_written_features(
    written: DataFrame, output: Location, names: Collection[str] | None = None
) -> DataFrame:
    """Add ``features`` and ``n_features`` to a job's ``written`` rows by reading back its output."""

    def decode(frame: bytes) -> tuple:
        return example.decode(tfrecord.extract_record(frame), names)

    return map_frames_at(
        written, Folder(output), "shard", "shard_offset", decode, DECODED_SCHEMA
    )
