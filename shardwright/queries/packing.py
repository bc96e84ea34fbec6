"""Queries that validate JPEG captures and pack them into shards."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, md5, octet_length

from shardwright.functions import features as feat
from shardwright.functions.paths import extension
from shardwright.plans import chain, exchange, pack, run_tables
from shardwright.queries.tables import (
    SHARD_SIZE,
    load_table,
    load_tree,
    resolve_output_folder,
)
from shardwright.reports import captures
from shardwright.reports.runs import pack_overlaps
from shardwright.sources.records import read_written_features
from shardwright.sources.trees import scan_files
from shardwright.storage import Location

TRAINING_PACK_OPTIONS = pack.PackOptions(prefix="train-", shard_size=SHARD_SIZE)


def packed_image_columns() -> list[Column]:
    """Build the ``width``, ``height`` and ``image_md5`` columns from a record's features."""
    return [
        feat.get_int64_value(feat.WIDTH).cast("int").alias("width"),
        feat.get_int64_value(feat.HEIGHT).cast("int").alias("height"),
        md5(feat.get_bytes_value(feat.IMAGE)).alias("image_md5"),
    ]


def images_to_tfrecords(
    spark: SparkSession, tables: str, output: Location | None = None
) -> DataFrame:
    """Pack the image tree. Return one row per selected file, with record details if packed."""
    output = resolve_output_folder(spark, output)
    images = load_tree(spark, tables, "image_files")
    result = pack.images_to_tfrecords(spark, images, output, TRAINING_PACK_OPTIONS)
    width, height, image_md5 = packed_image_columns()
    outcome = lit("packed").alias("outcome")
    label = feat.get_int64_value(feat.LABEL).alias("label")
    packed = read_written_features(result.written, output).select(
        "rel_path", outcome, width, height, label, image_md5, "shard", "pos"
    )
    failed = result.report.outcomes.where("outcome IN ('no_content', 'unreadable')")
    unreadable = failed.selectExpr("rel_path", "'unreadable' AS outcome")
    return packed.unionByName(unreadable, allowMissingColumns=True)


def images_to_tfrecords_with_backgrounds(
    spark: SparkSession, tables: str, output: Location | None = None
) -> DataFrame:
    """Pack images with backgrounds and constant features. Return one row per written record."""
    output = resolve_output_folder(spark, output)
    feature_args = ["rig=old", "rig=a=b", "draft", "image/format=JPG"]
    options = replace(
        TRAINING_PACK_OPTIONS, include_background=True, extra_args=feature_args
    )
    images = load_tree(spark, tables, "image_files")
    result = pack.images_to_tfrecords(spark, images, output, options)
    return read_written_features(result.written, output).select(
        "rel_path",
        md5(feat.get_bytes_value(feat.IMAGE)).alias("image_md5"),
        feat.get_text_value(feat.BG_FILENAME).alias("bg_filename"),
        md5(feat.get_bytes_value(feat.BG_IMAGE)).alias("bg_md5"),
        feat.get_int64_value(feat.BG_LABEL).alias("bg_label"),
        feat.get_text_value("rig").alias("rig"),
        feat.get_text_value(feat.FORMAT).alias("image_format"),
        "n_features",
        "shard",
        "pos",
    )


def pack_all_runs(
    spark: SparkSession, tables: str, output: Location | None = None
) -> DataFrame:
    """Execute all pack runs. Return one row per run and written record."""
    output = resolve_output_folder(spark, output)
    runs = load_table(spark, tables, "pack_runs")
    images = load_tree(spark, tables, "image_files")
    written = run_tables.pack_all_runs(spark, images, output, runs).written
    return read_written_features(
        written, output, [feat.LABEL, feat.BG_LABEL, feat.BG_FILENAME]
    ).select(
        "run_id",
        "rel_path",
        feat.get_int64_value(feat.LABEL).alias("label"),
        feat.get_int64_value(feat.BG_LABEL).alias("bg_label"),
        feat.get_text_value(feat.BG_FILENAME).alias("bg_filename"),
        "n_features",
        run_tables.run_relative_shard().alias("shard"),
        "pos",
    )


def pack_new_images(
    spark: SparkSession, tables: str, output: Location | None = None
) -> DataFrame:
    """Pack images not listed in any shard manifest. Return one row per written record."""
    output = resolve_output_folder(spark, output)
    images = load_tree(spark, tables, "image_files")
    shards = load_tree(spark, tables, "shard_files")
    options = replace(TRAINING_PACK_OPTIONS, prefix="new-")
    written = pack.pack_new_images(spark, images, output, shards, options).written
    return read_written_features(written, output).select(
        "rel_path", *packed_image_columns(), "shard", "pos"
    )


def pack_several_roots(
    spark: SparkSession, tables: str, output: Location | None = None
) -> DataFrame:
    """Pack the image and converted trees as the roots of two sites. Return one row per record."""
    output = resolve_output_folder(spark, output)
    roots = {
        "gs://captures/site-a": load_tree(spark, tables, "image_files"),
        "/mnt/site-b/jpeg": load_tree(spark, tables, "converted_files"),
    }
    options = replace(TRAINING_PACK_OPTIONS, include_background=True)
    return read_written_features(
        pack.pack_several_roots(spark, roots, output, options).written, output
    ).select(
        feat.get_text_value(feat.FILENAME).alias("filename"),
        *packed_image_columns(),
        feat.get_text_value(feat.BG_FILENAME).alias("bg_filename"),
        md5(feat.get_bytes_value(feat.BG_IMAGE)).alias("bg_md5"),
        "shard",
        "pos",
    )


def hdr_to_tfrecords(
    spark: SparkSession, tables: str, output: Location | None = None
) -> DataFrame:
    """Convert HDR captures and backgrounds directly to shards. Return one row per record."""
    output = resolve_output_folder(spark, output)
    options = replace(TRAINING_PACK_OPTIONS, include_background=True)
    result = chain.hdr_to_tfrecords(
        spark, load_tree(spark, tables, "hdr_files"), output, options
    )
    return read_written_features(result.written, output).select(
        feat.get_text_value(feat.FILENAME).alias("filename"),
        "width",
        "height",
        feat.get_text_value(feat.BG_FILENAME).alias("bg_filename"),
        feat.get_bytes_value(feat.IMAGE).alias("jpeg"),
        feat.get_bytes_value(feat.BG_IMAGE).alias("bg_jpeg"),
        "shard",
        "pos",
    )


def images_to_class_dirs(
    spark: SparkSession, tables: str, output: Location | None = None
) -> DataFrame:
    """Write images to class directories by capture directory label. Return one row per file."""
    output = resolve_output_folder(spark, output)
    labels = run_tables.folder_labels(load_table(spark, tables, "pack_runs"))
    images = load_tree(spark, tables, "image_files")
    written = chain.images_to_class_dirs(spark, images, output, labels).written
    out_path = col("shard").alias("out_path")
    return read_written_features(written, output).select(
        "rel_path", "class_id", "class_idx", out_path, *packed_image_columns()
    )


def probe_jpeg(spark: SparkSession, tables: str) -> DataFrame:
    """Report each JPEG's dimensions and layout, flagging files the pack job would reject."""
    headers = captures.jpeg_headers(load_tree(spark, tables, "image_files"))
    return headers.drop("folder").withColumnRenamed("outcome", "status")


def background_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Report valid, invalid, missing and unused backgrounds per capture directory."""
    return captures.background_coverage(load_tree(spark, tables, "image_files"))


def overlapping_pack_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Find JPEG files selected by multiple pack runs, possibly with conflicting labels."""
    images = load_tree(spark, tables, "image_files")
    return pack_overlaps(load_table(spark, tables, "pack_runs"), images)


def export_and_scan_tree(
    spark: SparkSession, tables: str, output: Location | None = None
) -> DataFrame:
    """Export the image table as files, then list and read them. Return one row per file found."""
    output = resolve_output_folder(spark, output)
    exchange.export_tree(spark, load_tree(spark, tables, "image_files"), output)
    return (
        scan_files(spark, output)
        .read()
        .select(
            "rel_path",
            extension().alias("extension"),
            octet_length("content").cast("bigint").alias("n_bytes"),
            md5("content").alias("content_md5"),
        )
    )


EXPORTED_FILES_SQL = r"""
SELECT DISTINCT rel_path,
       translate(regexp_extract(rel_path, '\.[^./]*$'),
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS extension,
       octet_length(content) AS n_bytes,
       md5(content) AS content_md5
FROM image_files
WHERE content IS NOT NULL
"""
