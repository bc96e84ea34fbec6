"""Validate and classify inputs. This is a job's first step, and the only step of a dry run.

Each function returns narrow rows with ``rel_path`` and an ``outcome``, which is ``ok`` for usable
inputs. Files skipped based on their path are never read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, when

from shardwright.defaults import BACKGROUND_MARKER
from shardwright.formats import jpeg
from shardwright.functions import features as feat
from shardwright.functions import paths
from shardwright.functions.class_filters import matches_class_filter
from shardwright.operators.images import probe_hdr, probe_jpeg
from shardwright.operators.selection import matches_path_filter
from shardwright.sources.records import FRAME_KEY, read_examples, read_frames
from shardwright.sources.trees import FileTree

FRAME_LOCATION_COLUMNS = (*FRAME_KEY, "byte_offset", "record_length", "checksum")


def _inspect_files(
    tree: FileTree,
    skip_reason: Column,
    inspect_content: Callable[[FileTree], DataFrame],
    keep: Sequence[str] = (),
    one_pass: bool = False,
) -> DataFrame:
    if one_pass:
        masked_content = when(skip_reason.isNull(), col("content"))
        inspected_df = inspect_content(
            tree.transform(lambda files: files.withColumn("content", masked_content))
        )
        return inspected_df.withColumn("outcome", coalesce(skip_reason, "outcome"))
    path_outcomes_df = tree.rows.select("rel_path", *keep, skip_reason.alias("outcome"))
    inspected_df = inspect_content(tree.where(skip_reason.isNull()))
    return inspected_df.unionByName(
        path_outcomes_df.where("outcome IS NOT NULL"), allowMissingColumns=True
    )


def inspect_hdr(tree: FileTree) -> DataFrame:
    """Classify each file as ``ignored``, ``no_content``, ``unreadable`` or ``ok``."""

    def inspect_content(hdr_tree: FileTree) -> DataFrame:
        return probe_hdr(hdr_tree.read().select("rel_path", "content"))

    skip_reason = when(~paths.has_extension(paths.HDR_EXTENSIONS), "ignored")
    return tree.once(_inspect_files(tree, skip_reason, inspect_content))


def inspect_images(
    tree: FileTree,
    include: str = "",
    exclude: str | None = BACKGROUND_MARKER,
    keep: Sequence[str] = (),
    one_pass: bool = False,
) -> DataFrame:
    """Classify each file as ``ignored``, ``excluded``, ``no_content``, ``unreadable`` or ``ok``.

    Valid images have ``width`` and ``height``, and every file has ``n_copies``, its number of
    occurrences in the tree. ``keep`` lists additional tree columns to pass through.

    ``one_pass`` is intended for streaming from a table. All rows then share one scan and one Python
    step, with ``content`` set to null for skipped files. That step drops most duplicates of a file
    without counting them.
    """

    def inspect_content(image_tree: FileTree) -> DataFrame:
        files = image_tree.read(suffices=jpeg.read_header)
        dedup_key = "rel_path" if one_pass else None
        probed_df = probe_jpeg(files.select("rel_path", *keep, "content"), dedup_key)
        outcome = expr(
            "if(outcome IN ('ok', 'no_content'), outcome, 'unreadable') AS outcome"
        )
        return probed_df.select("rel_path", *keep, outcome, "width", "height")

    ignored = when(~paths.has_extension(paths.JPEG_EXTENSIONS), "ignored")
    skip_reason = ignored.when(~matches_path_filter(include, exclude), "excluded")
    return tree.once_with_count(
        _inspect_files(tree, skip_reason, inspect_content, keep, one_pass)
    )


def inspect_shards(
    tree: FileTree,
    class_filter: str = "",
    holds_records: Callable[[], Column] = paths.is_shard,
) -> DataFrame:
    """Classify each frame and return its location and ``class_id``.

    The outcome is a corruption status, ``not_example``, ``no_label``, ``excluded`` (by the class
    filter) or ``ok``. A file without frames gets one row: ``ignored``, ``no_content`` or ``empty``.
    ``holds_records`` returns the path predicate that selects which files to read.
    """
    outcome = (
        when(col("outcome") != "ok", col("outcome"))
        .when(isnull("class_id"), "no_label")
        .when(matches_class_filter(class_filter), "ok")
        .otherwise("excluded")
    )

    def inspect_content(shard_tree: FileTree) -> DataFrame:
        records_df = read_examples(shard_tree, [feat.LABEL])
        labelled_df = records_df.withColumn(
            "class_id", feat.get_int64_value(feat.LABEL)
        )
        return labelled_df.select(
            *FRAME_LOCATION_COLUMNS, "class_id", outcome.alias("outcome")
        )

    return tree.once(
        _inspect_files(tree, when(~holds_records(), "ignored"), inspect_content)
    )


def inspect_class_files(tree: FileTree) -> DataFrame:
    """Classify files by their first frame: ``ignored``, ``no_content``, ``unreadable`` or ``ok``."""
    skip_reason = when(paths.parse_class_id().isNull(), "ignored")
    return tree.once(_inspect_files(tree, skip_reason, inspect_first_frames))


def inspect_first_frames(tree: FileTree, keep_bytes: bool = False) -> DataFrame:
    """Locate each file's first record and classify it as ``no_content``, ``unreadable`` or ``ok``."""
    outcome_sql = """CASE status WHEN 'intact' THEN 'ok'
                             WHEN 'no_content' THEN 'no_content' ELSE 'unreadable' END"""
    frames_df = read_frames(tree, first_only=True, keep_bytes=keep_bytes)
    return frames_df.select(
        *FRAME_LOCATION_COLUMNS,
        expr(outcome_sql).alias("outcome"),
        *["frame"] * keep_bytes,
    )
