"""Reports that preview tables of pack and merge runs before they are executed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr

from shardwright.formats.tfrecord import FRAMING_BYTES
from shardwright.functions import features as feat
from shardwright.functions.class_filters import parse_class_filter_column
from shardwright.operators.inspection import inspect_images
from shardwright.operators.sampling import compute_class_sizes
from shardwright.operators.selection import join_classes_to_ranges
from shardwright.plans.run_tables import (
    validate_merge_runs,
    validate_pack_runs,
    match_images_to_runs,
)
from shardwright.scratch import materialize
from shardwright.sources.records import read_frames
from shardwright.sources.trees import FileTree, scan_class_dirs


def class_filter_coverage(runs: DataFrame, tree: FileTree) -> DataFrame:
    """Report whether each merge run's filter is valid and how many classes and files it matches."""
    parsed_filters = runs.select(
        "run_id", parse_class_filter_column("class_filter").alias("ranges")
    )
    class_sizes = compute_class_sizes(
        scan_class_dirs(tree.spark, tree).names("class_id")
    )
    coverage = (
        join_classes_to_ranges(class_sizes, parsed_filters)
        .groupBy("run_id")
        .agg(
            count("*").alias("n_classes"),
            F.sum("class_size").alias("n_files"),
            F.min("class_id").alias("min_class"),
            F.max("class_id").alias("max_class"),
        )
    )
    validated_runs = parsed_filters.selectExpr("run_id", "ranges IS NOT NULL AS valid")
    return validated_runs.join(coverage, "run_id", "left").selectExpr(
        "run_id",
        "valid",
        "if(valid, coalesce(n_classes, 0), NULL) AS n_classes",
        "if(valid, coalesce(n_files, 0), NULL) AS n_files",
        "min_class",
        "max_class",
    )


def merge_forecast(runs: DataFrame, tree: FileTree) -> DataFrame:
    """Return each merge run's ``outcome`` and its expected record, byte and shard counts.

    Files are sampled uniformly within a class, so the expected output is computed from class
    averages without sampling. Files with no readable first record still consume a draw.
    Rejected runs and runs with outcome ``no_classes`` report zeros.
    """
    class_files = scan_class_dirs(tree.spark, tree)
    first_records = read_frames(class_files, first_only=True)
    class_averages = (
        class_files.once(first_records.select("rel_path", "class_id", "record_length"))
        .groupBy("class_id")
        .agg(
            expr("count(record_length) / count(*) AS records_per_draw"),
            expr(
                f"avg(coalesce(record_length + {FRAMING_BYTES}, 0)) AS bytes_per_draw"
            ),
        )
    )
    validated_runs = validate_merge_runs(runs)
    totals = (
        join_classes_to_ranges(class_averages, validated_runs.where("outcome = 'ok'"))
        .groupBy("run_id", "shard_size")
        .agg(
            count("*").alias("n_classes"),
            F.sum("max_count").alias("n_draws"),
            expr("floor(sum(max_count * records_per_draw) + 0.5) AS expected_records"),
            expr("floor(sum(max_count * bytes_per_draw) + 0.5) AS expected_bytes"),
        )
        .withColumn("expected_shards", expr("ceil(expected_records / shard_size)"))
        .drop("shard_size")
    )
    outcome = expr("if(outcome = 'ok' AND n_classes = 0, 'no_classes', outcome)")
    all_runs = validated_runs.select("run_id", "outcome").join(totals, "run_id", "left")
    return all_runs.fillna(0, totals.columns[1:]).withColumn("outcome", outcome)


def pack_overlaps(runs: DataFrame, tree: FileTree) -> DataFrame:
    """Find readable JPEGs that multiple runs would pack, and check whether their labels agree.

    A label set in ``extra_args`` is written as text, so it never equals a numeric label.
    """
    matched = match_images_to_runs(
        tree, validate_pack_runs(runs).where("outcome = 'ok'")
    )
    features = concat(
        feat.build_image_entries({feat.LABEL: col("class_id")}), "constants"
    )
    labelled = matched.withColumn("features", features).withColumn(
        "label", feat.find(feat.LABEL)
    )
    image_usage = labelled.groupBy("rel_path").agg(
        count("*").alias("n_runs"),
        F.min("run_id").alias("first_run"),
        F.max("run_id").alias("last_run"),
        expr("min(label) = max(label) AS same_label"),
    )
    overlaps = materialize(image_usage.where("n_runs > 1"))
    readable = inspect_images(tree.narrow_to(overlaps), exclude=None).where(
        "outcome = 'ok'"
    )
    return overlaps.join(readable, "rel_path", "semi")
