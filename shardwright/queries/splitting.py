"""Queries that split shards into class folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, md5

from shardwright.functions import features as feat
from shardwright.functions.paths import parse_class_id
from shardwright.plans import split
from shardwright.queries.tables import load_tree, resolve_output_folder
from shardwright.sources.records import read_written_features
from shardwright.sources.trees import read_files, repartition_evenly
from shardwright.storage import Location


def describe_class_files(written_df: DataFrame, output: Location) -> DataFrame:
    """Read back each single-record file and return its source, path, feature count and image MD5."""
    return read_written_features(written_df, output, [feat.IMAGE]).select(
        "rel_path",
        "record_idx",
        "class_id",
        "class_idx",
        col("shard").alias("out_path"),
        "n_features",
        md5(feat.get_bytes_value(feat.IMAGE)).alias("image_md5"),
    )


def describe_shards(
    written_df: DataFrame, output: Location, *group_cols: str
) -> DataFrame:
    """Return ``n_records``, ``file_bytes`` and ``file_md5`` for each written ``shard``."""
    shards = repartition_evenly(
        written_df.groupBy("shard", *group_cols).agg(count("*").alias("n_records"))
    )
    return read_files(shards, output, "shard", "content").selectExpr(
        *shards.columns,
        "bigint(octet_length(content)) AS file_bytes",
        "md5(content) AS file_md5",
    )


def split_by_class(
    spark: SparkSession, tables: str, output: Location | None = None
) -> DataFrame:
    """Split the shard tree into one file per labelled record. Returns one row per written file."""
    output = resolve_output_folder(spark, output)
    shards = load_tree(spark, tables, "shard_files")
    return describe_class_files(
        split.split_by_class(spark, shards, output).written, output
    )


def split_selected_classes(
    spark: SparkSession, tables: str, output: Location | None = None
) -> DataFrame:
    """Split the shard tree, keeping only classes 1 to 5, -7 and 1000 to 1010."""
    output = resolve_output_folder(spark, output)
    shards = load_tree(spark, tables, "shard_files")
    result = split.split_by_class(
        spark, shards, output, class_filter="1-5,3,,-7,1000-1010"
    )
    return describe_class_files(result.written, output).drop("n_features")


def refile_class_dirs(
    spark: SparkSession, tables: str, output: Location | None = None
) -> DataFrame:
    """Re-split the class tree, writing each record to its own file in the folder for its label.

    This relocates misfiled records and recovers those that a merge would never read.
    """
    output = resolve_output_folder(spark, output)
    files = load_tree(spark, tables, "class_files")
    return split.refile_class_dirs(spark, files, output).written.select(
        "rel_path",
        "record_idx",
        parse_class_id().alias("old_class_id"),
        "class_id",
        "class_idx",
        col("shard").alias("out_path"),
    )


def split_into_class_shards(
    spark: SparkSession, tables: str, output: Location | None = None
) -> DataFrame:
    """Split the shard tree by class into files of 64 records. Returns one row per written file."""
    output = resolve_output_folder(spark, output)
    shards = load_tree(spark, tables, "shard_files")
    written_df = split.split_by_class(
        spark, shards, output, records_per_file=64
    ).written
    return describe_shards(written_df, output, "class_id").withColumnRenamed(
        "shard", "out_path"
    )


def append_to_class_dirs(
    spark: SparkSession, tables: str, output: Location | None = None
) -> DataFrame:
    """Split the shard tree, continuing the file numbering of the existing class tree."""
    output = resolve_output_folder(spark, output)
    shards = load_tree(spark, tables, "shard_files")
    class_files = load_tree(spark, tables, "class_files")
    result = split.append_to_class_dirs(
        spark, shards, output / "classes", output / "state", existing=class_files
    )
    return result.written.selectExpr(
        "rel_path",
        "record_idx",
        "class_id",
        "first_free",
        "class_idx",
        "shard AS out_path",
    )
