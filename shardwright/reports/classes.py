"""Reports on a tree of class folders, used to choose merge parameters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    expr,
    get,
    lag,
    percentile_approx,
    regexp_extract,
)

from shardwright.defaults import DEFAULT_QUOTA
from shardwright.functions import features as feat
from shardwright.functions.paths import get_top_level_folder
from shardwright.sources.records import FRAME_KEY, read_examples, read_frames
from shardwright.sources.trees import FileTree, scan_class_dirs

BLOCK_NUMBERS = 1 << 14

_NUMBERED_FILE_PATTERN = r"\A((?:class_)?([+-]?[0-9]+))/([0-9]{1,18})(?:\.[^./]*)?\z"


def class_inventory(tree: FileTree, quota: int = DEFAULT_QUOTA) -> DataFrame:
    """Return each class's size and how a merge with this quota would over- or undersample it."""
    files = scan_class_dirs(tree.spark, tree).names("class_id", "size_bytes")
    class_stats = files.groupBy("class_id").agg(
        count("*").alias("n_files"),
        count_distinct(get_top_level_folder()).alias("n_folders"),
        F.sum("size_bytes").alias("total_bytes"),
    )
    return class_stats.selectExpr(
        "*",
        f"{quota:d} div n_files AS draws_each",
        f"{quota:d} % n_files AS n_extra",
        f"greatest(n_files - {quota:d}, 0) AS n_unused",
    )


def numbering_gaps(tree: FileTree) -> DataFrame:
    """Find the ranges of missing file numbers in each class folder, up to its highest number.

    A completed split numbers files consecutively, so gaps indicate an interrupted split or lost
    files. Different folder names for the same class are checked separately, and file extensions
    are ignored. Gaps are detected within each block of numbers, then between block boundaries.
    """
    folder, class_id, number = (
        regexp_extract("rel_path", _NUMBERED_FILE_PATTERN, n) for n in (1, 2, 3)
    )
    numbers = (
        tree.rows.select(folder, class_id.try_cast("bigint"), number.try_cast("bigint"))
        .toDF("folder", "class_id", "number")
        .dropna()
        .distinct()
        .withColumn("block", expr(f"number div {BLOCK_NUMBERS}"))
    )
    key_cols = ["folder", "class_id"]
    block_window = Window.partitionBy(*key_cols, "block").orderBy("number")
    within_blocks = numbers.select(
        *key_cols, lag("number").over(block_window).alias("previous"), "number"
    )
    block_bounds = numbers.groupBy(*key_cols, "block").agg(
        F.min("number").alias("number"), F.max("number").alias("last")
    )
    folder_window = Window.partitionBy(*key_cols).orderBy("block")
    between_blocks = block_bounds.select(
        *key_cols, lag("last", default=-1).over(folder_window), "number"
    )
    return (
        within_blocks.union(between_blocks)
        .where("number - previous > 1")
        .selectExpr(
            *key_cols,
            "previous + 1 AS first_missing",
            "number - 1 AS last_missing",
            "number - previous - 1 AS n_missing",
        )
    )


def audit_class_dirs(tree: FileTree) -> DataFrame:
    """Count, per class, files with an unusable or misfiled first record, and records past the first."""
    class_files = scan_class_dirs(tree.spark, tree)
    frames = read_examples(class_files, [feat.LABEL]).withColumn(
        "label", feat.get_int64_value(feat.LABEL)
    )
    verdict_expr = """CASE WHEN record_idx > 0 THEN if(status = 'intact', 'unreached', NULL)
                      WHEN status != 'intact' THEN 'unreadable'
                      WHEN outcome != 'ok' THEN 'not_example'
                      WHEN label IS NULL THEN 'no_label'
                      WHEN label != class_id THEN 'misfiled'
                      ELSE 'good' END AS verdict"""
    verdicts = (
        "unreadable",
        "not_example",
        "no_label",
        "misfiled",
        "good",
        "unreached",
    )
    return (
        class_files.once(frames.selectExpr(*FRAME_KEY, "class_id", verdict_expr))
        .groupBy("class_id")
        .agg(
            expr("count_if(verdict != 'unreached') AS n_files"),
            *(
                expr(f"count_if(verdict = '{verdict}') AS n_{verdict}")
                for verdict in verdicts
            ),
        )
    )


def record_sizes(
    tree: FileTree, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Summarize, per class, the sizes of records a merge would copy. Percentiles are approximate."""
    class_files = scan_class_dirs(tree.spark, tree)
    first_records = read_frames(class_files, first_only=True).where("status = 'intact'")
    size_stats = (
        class_files.once(first_records.select("rel_path", "class_id", "record_length"))
        .groupBy("class_id")
        .agg(
            count("*").alias("n_records"),
            F.sum("record_length").alias("total_bytes"),
            F.max("record_length").alias("max_bytes"),
            percentile_approx("record_length", [p / 100 for p in percentiles]).alias(
                "estimates"
            ),
        )
    )
    percentile_cols = {
        f"p{p:02d}": get("estimates", i) for i, p in enumerate(percentiles)
    }
    return size_stats.withColumns(percentile_cols).drop("estimates")
