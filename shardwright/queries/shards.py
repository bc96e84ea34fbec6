"""Queries that read, validate and rewrite the existing shard tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, md5, regexp_replace

from shardwright.formats.manifest import HEADER_LINE_COUNT
from shardwright.functions import features as feat
from shardwright.functions.paths import is_shard, manifest_path
from shardwright.plans import exchange, rewrite
from shardwright.queries.splitting import describe_shards
from shardwright.queries.tables import SHARD_SIZE, load_tree, resolve_output_folder
from shardwright.reports import dry_run, shards
from shardwright.sources.records import (
    FRAME_KEY,
    read_written_features,
    read_frames,
    record_in,
)
from shardwright.sources.trees import read_files
from shardwright.storage import Location


def read_tfrecords(spark: SparkSession, tables: str) -> DataFrame:
    """Return every TFRecord frame with its status, plus the length and MD5 of valid records."""
    tree = load_tree(spark, tables, "shard_files").where(is_shard())
    frames = read_frames(tree, keep_bytes=True).where("record_idx IS NOT NULL")
    record_md5 = md5(record_in("frame")).alias("record_md5")
    return tree.once(
        frames.select(*FRAME_KEY, "byte_offset", "status", "record_length", record_md5)
    )


def decode_examples(spark: SparkSession, tables: str) -> DataFrame:
    """Decode all Examples without a schema and return every feature value."""
    return shards.feature_values(load_tree(spark, tables, "shard_files"))


def decode_image_examples(
    spark: SparkSession, tables: str, output: Location | None = None
) -> DataFrame:
    """Save the shards as a typed image table. Return one row per Example, with image MD5s."""
    output = resolve_output_folder(spark, output)
    tree = load_tree(spark, tables, "shard_files")
    table = exchange.image_shards_to_table(spark, tree, output).written
    hashed = table.withColumns({"image": md5("image"), "bg_image": md5("bg_image")})
    return hashed.withColumnsRenamed({"image": "image_md5", "bg_image": "bg_md5"})


def compact_shards(
    spark: SparkSession, tables: str, output: Location | None = None
) -> DataFrame:
    """Compact all valid records into full shards. Return one row per shard, with checksums."""
    output = resolve_output_folder(spark, output)
    tree = load_tree(spark, tables, "shard_files")
    written = rewrite.compact_shards(
        spark, tree, output, SHARD_SIZE, prefix="all-"
    ).written
    shard_summaries = describe_shards(written, output)
    with_manifest_paths = shard_summaries.withColumn("manifest", manifest_path("shard"))
    manifests = read_files(with_manifest_paths, output, "manifest", "text")
    header_pattern = r"\A" + r"[^\n]*\n" * HEADER_LINE_COUNT
    sources = regexp_replace(col("text").cast("string"), header_pattern, "")
    return manifests.select(*shard_summaries.columns, md5(sources).alias("sources_md5"))


def tag_shards(
    spark: SparkSession, tables: str, output: Location | None = None
) -> DataFrame:
    """Set the ``split``, ``rule`` and ``blank`` features on each Example. Return one row each."""
    output = resolve_output_folder(spark, output)
    tree = load_tree(spark, tables, "shard_files")
    feature_args = ["split=test", "split=val", "rule=w=2h", "blank=", "draft"]
    written = rewrite.tag_shards(spark, tree, output, feature_args).written
    return read_written_features(written, output, [feat.LABEL, feat.IMAGE]).select(
        *FRAME_KEY,
        "pos",
        "n_replaced",
        "n_features",
        feat.get_int64_value(feat.LABEL).alias("label"),
        md5(feat.get_bytes_value(feat.IMAGE)).alias("image_md5"),
    )


def add_backgrounds_to_shards(
    spark: SparkSession, tables: str, output: Location | None = None
) -> DataFrame:
    """Backfill missing backgrounds from the image tree. Return one row per Example."""
    output = resolve_output_folder(spark, output)
    tree = load_tree(spark, tables, "shard_files")
    images = load_tree(spark, tables, "image_files")
    written = rewrite.add_backgrounds_to_shards(spark, tree, output, images).written
    return read_written_features(
        written, output, [feat.BG_LABEL, feat.BG_IMAGE]
    ).select(
        *FRAME_KEY,
        "pos",
        "action",
        feat.get_int64_value(feat.BG_LABEL).alias("bg_label"),
        md5(feat.get_bytes_value(feat.BG_IMAGE)).alias("bg_md5"),
    )


def repack_changed_images(
    spark: SparkSession, tables: str, output: Location | None = None
) -> DataFrame:
    """Rewrite shards whose source images have changed. Return one row per written record."""
    output = resolve_output_folder(spark, output)
    tree = load_tree(spark, tables, "shard_files")
    images = load_tree(spark, tables, "image_files")
    written = rewrite.repack_changed_images(spark, tree, output, images).written
    return read_written_features(
        written, output, [feat.LABEL, feat.WIDTH, feat.HEIGHT, feat.IMAGE]
    ).select(
        *FRAME_KEY,
        "pos",
        "action",
        feat.get_int64_value(feat.LABEL).alias("label"),
        feat.get_int64_value(feat.WIDTH).alias("width"),
        feat.get_int64_value(feat.HEIGHT).alias("height"),
        md5(feat.get_bytes_value(feat.IMAGE)).alias("image_md5"),
    )


def unpack_images(
    spark: SparkSession, tables: str, output: Location | None = None
) -> DataFrame:
    """Extract the stored images and backgrounds to files. Return one row per written file."""
    output = resolve_output_folder(spark, output)
    tree = load_tree(spark, tables, "shard_files")
    written = exchange.unpack_images(spark, tree, output).written
    return read_files(written, output, "out_path", "content").selectExpr(
        *FRAME_KEY,
        "role",
        "out_path",
        "label",
        "bigint(octet_length(content)) AS n_bytes",
        "md5(content) AS file_md5",
    )


def verify_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Report how much of each shard is usable for training."""
    return shards.verify_shards(load_tree(spark, tables, "shard_files"))


def feature_census(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the feature names in the shard tree, with their types and value counts."""
    return shards.feature_census(load_tree(spark, tables, "shard_files"))


def shard_class_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Report the class distribution across the shards of each top-level directory."""
    return shards.shard_class_mix(load_tree(spark, tables, "shard_files"))


def approx_images_per_class(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the distinct image count per class, ignoring duplicates introduced by merges."""
    return shards.images_per_class(load_tree(spark, tables, "shard_files"))


def audit_image_examples(spark: SparkSession, tables: str) -> DataFrame:
    """Find image schema violations and dimensions that do not match the JPEG header."""
    return shards.audit_image_examples(load_tree(spark, tables, "shard_files"))


def audit_packed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile each shard's records against the current image tree."""
    tree = load_tree(spark, tables, "shard_files")
    images = load_tree(spark, tables, "image_files")
    return shards.audit_packed_sources(tree, images)


def run_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report what each of the four jobs would accept, ignore or reject across its full input."""
    return dry_run.run_report(
        convert=load_tree(spark, tables, "hdr_files"),
        pack=load_tree(spark, tables, "image_files"),
        split=load_tree(spark, tables, "shard_files"),
        merge=load_tree(spark, tables, "class_files"),
    )
