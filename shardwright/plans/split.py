"""Split shards into one directory per class."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    expr,
    format_string,
    regexp_extract,
    xxhash64,
)

from shardwright.functions.class_filters import parse_class_filter
from shardwright.functions.paths import build_class_file_path, parse_class_id, is_shard
from shardwright.operators.inspection import FRAME_LOCATION_COLUMNS, inspect_shards
from shardwright.operators.joins import lookup_join
from shardwright.operators.numbering import (
    number_within_class,
    require_positive,
    integer_divide,
)
from shardwright.plans.results import JobResult, Report
from shardwright.plans.shard_plan import ShardPlan
from shardwright.sinks.batch_table import BatchTable
from shardwright.sinks.shards import partition_and_sort_by_shard, write_sorted_shards
from shardwright.sources.records import FRAME_KEY, fetch_frames
from shardwright.sources.trees import FileTree, Source, open_tree
from shardwright.storage import Folder, Location

FIRST_FREE_SCHEMA = "class_id bigint, first_free bigint"


def split_by_class(
    spark: SparkSession,
    source: Source,
    output: Location,
    class_filter: str = "",
    records_per_file: int = 1,
    resume: bool = False,
) -> JobResult:
    """Copy each labelled Example matching the filter to ``class_<label>/<number>.tfrecord``.

    Records are numbered within each class by source path, then record index, and copied byte for
    byte. The merge job reads only the first record of each file, so increase ``records_per_file``
    only for other consumers. ``resume`` continues an interrupted run without rewriting completed
    files.
    """
    require_positive(records_per_file=records_per_file)
    parse_class_filter(class_filter)
    tree = open_tree(spark, source, apart_from=Folder(output))
    return plan_split(tree, class_filter, records_per_file).publish(output, resume)


def refile_class_dirs(
    spark: SparkSession, source: Source, output: Location, resume: bool = False
) -> JobResult:
    """Re-split a class tree, reading shards at any depth and class files with any name."""
    tree = open_tree(spark, source, apart_from=Folder(output))
    plan = plan_split(
        tree, holds_records=lambda: is_shard() | parse_class_id().isNotNull()
    )
    return plan.publish(output, resume)


def plan_split(
    tree: FileTree,
    class_filter: str = "",
    records_per_file: int = 1,
    holds_records: Callable[[], Column] = is_shard,
) -> ShardPlan:
    """Scan each shard once and assign an output file to every record matching the filter."""
    report = Report.stored("split", inspect_shards(tree, class_filter, holds_records))
    assignments = assign_class_files(
        number_within_class(report.accepted, FRAME_KEY), records_per_file
    )
    load_frames = partial(
        fetch_frames,
        tree.where(holds_records()),
        arrange=partition_and_sort_by_shard if records_per_file > 1 else None,
        prune="excluded" in report.counts or not report.accepts_most,
    )
    return ShardPlan(assignments, load_frames, [report])


def append_to_class_dirs(
    spark: SparkSession,
    source: Source,
    output: Location,
    state: Location,
    class_filter: str = "",
    existing: Source | None = None,
) -> JobResult:
    """Append new shards to a class tree, continuing from each class's highest file number.

    The first attempt checkpoints the start offsets in ``state``, a directory that must be unique to
    this append. Retries with the same ``state`` are idempotent: they write the same files and add
    no duplicate records. Pass the tree's file listing as ``existing`` to avoid scanning ``output``.
    """
    parse_class_filter(class_filter)
    tree = open_tree(spark, source, apart_from=Folder(output))
    report = select_records(tree, class_filter)
    digest = bit_xor(xxhash64(*FRAME_LOCATION_COLUMNS)).alias("digest")
    class_digests = report.accepted.groupBy("class_id").agg(digest)
    offset_table = BatchTable(
        spark, Folder(state) / "first_free", f"{FIRST_FREE_SCHEMA}, digest bigint"
    )
    if not offset_table.next_batch_id():
        class_tree = open_tree(spark, output if existing is None else existing)
        offset_table.apply(
            0, class_digests.join(get_next_file_numbers(class_tree), "class_id", "left")
        )
    elif not class_digests.join(
        offset_table.read(), class_digests.columns, "anti"
    ).isEmpty():
        raise ValueError(f"{Folder(state)} belongs to an append of other records")
    return JobResult(
        write_by_class(tree, report.accepted, output, offset_table.read()), [report]
    )


def select_records(tree: FileTree, class_filter: str = "") -> Report:
    """Scan each shard once to find the labelled Examples matching the filter."""
    return Report.stored("split", inspect_shards(tree, class_filter))


def assign_class_files(
    numbered_records: DataFrame, records_per_file: int = 1
) -> DataFrame:
    """Derive the output file (``shard``) and position within it (``pos``) from ``class_idx``."""
    class_idx = col("class_idx")
    file_path = build_class_file_path(
        "class_id", integer_divide(class_idx, records_per_file)
    )
    assignments = numbered_records.withColumns(
        {"shard": file_path, "pos": class_idx % records_per_file}
    )
    return (
        assignments.withColumn("shard_records", expr("1L"))
        if records_per_file == 1
        else assignments
    )


def list_numbered_files(class_tree: FileTree) -> DataFrame:
    """Return ``class_id`` and ``number`` for the files in the split job's output directories."""
    pattern = r"\Aclass_(-?[0-9]+)/([0-9]{1,18})\.tfrecord\z"
    class_id_str, number_str = (
        regexp_extract("rel_path", pattern, group) for group in (1, 2)
    )
    class_id = class_id_str.try_cast("bigint")
    files = class_tree.rows.where(class_id_str == format_string("%05d", class_id))
    return files.select(
        class_id.alias("class_id"), number_str.try_cast("bigint").alias("number")
    )


def get_next_file_numbers(class_tree: FileTree) -> DataFrame:
    """Return each class's highest file number plus one. Gaps are not refilled."""
    next_number = expr("max(number) + 1 AS first_free")
    return list_numbered_files(class_tree).groupBy("class_id").agg(next_number)


def write_by_class(
    tree: FileTree, records: DataFrame, output: Location, start_offsets: DataFrame
) -> DataFrame:
    """Write one file per record, numbered from its class's ``first_free`` offset (default 0)."""
    start_offsets = start_offsets.select("class_id", "first_free")
    records = lookup_join(records, start_offsets, ["class_id"]).fillna(
        {"first_free": 0}
    )
    numbered_records = number_within_class(records, FRAME_KEY)
    assignments = assign_class_files(
        numbered_records.withColumn("class_idx", expr("first_free + class_idx"))
    )
    return write_sorted_shards(
        fetch_frames(tree.where(is_shard()), assignments), output
    )
