"""Reports on the contents and integrity of a shard tree."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    map_from_arrays,
    sequence,
    sha2,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from shardwright.formats.tfrecord import FRAMING_BYTES
from shardwright.functions import features as feat
from shardwright.functions.paths import is_shard
from shardwright.operators.examples import extract_label
from shardwright.operators.images import probe_jpeg
from shardwright.operators.joins import salted_join
from shardwright.scratch import materialize
from shardwright.sources.records import FRAME_KEY, read_examples
from shardwright.sources.trees import FileTree

# 2**14 HyperLogLog registers estimate distinct counts with a standard error of about 0.8%.
_SKETCH_BITS = 14


def _read_valid_examples(
    tree: FileTree, feature_names: Collection[str] | None = None, **options
) -> DataFrame:
    return read_examples(tree.where(is_shard()), feature_names, **options).where(
        "outcome = 'ok'"
    )


def _feature_summary() -> Column:
    """Build a column with each feature's name, kind and length, omitting its values."""

    def summarize(feature: Column) -> Column:
        kind = feat.kind(feature)
        length = feat.count_values(feature)
        return struct(
            feature["name"].alias("name"), kind.alias("kind"), length.alias("length")
        )

    return transform("features", summarize).alias("outline")


def verify_shards(tree: FileTree) -> DataFrame:
    """Report each shard's final read status and how much of it is usable for training."""
    frames = read_examples(tree.where(is_shard()), [feat.LABEL]).select(
        *FRAME_KEY,
        "status",
        "outcome",
        "record_length",
        "file_bytes",
        feat.get_int64_value(feat.LABEL).alias("label"),
    )
    agg_exprs = [
        """coalesce(max(status) FILTER (WHERE status IN ('no_content', 'truncated', 'bad_length')),
                    'clean') AS ending""",
        "count_if(status = 'intact') AS n_intact",
        "count_if(status = 'bad_data') AS n_bad_data",
        "count_if(outcome = 'ok') AS n_examples",
        "count(label) AS n_labelled",
        f"max(file_bytes) - coalesce(sum(record_length + {FRAMING_BYTES}), 0) AS lost_bytes",
    ]
    shard_stats = tree.once(frames).groupBy("rel_path").agg(*map(expr, agg_exprs))
    healthy_expr = (
        "ending = 'clean' AND n_bad_data = 0 AND n_labelled = n_intact AND n_intact > 0"
    )
    return shard_stats.withColumn("healthy", expr(healthy_expr))


def feature_values(tree: FileTree) -> DataFrame:
    """Return one row per feature value, without requiring a schema. Bytes are shown as MD5 hashes.

    An empty feature produces one row with ``value_idx`` -1.
    """
    hashed_features = expr(
        """transform(features, f -> struct(f.name, f.float_list, f.int64_list,
               transform(f.bytes_list, value -> md5(value)) AS bytes_list)) AS features"""
    )
    records = tree.once(
        _read_valid_examples(tree).select(*FRAME_KEY, hashed_features), *FRAME_KEY
    )
    feature = col("feature")
    last_idx = feat.count_values(feature) - 1
    return (
        records.select(*FRAME_KEY, explode("features").alias("feature"))
        .withColumn("value_idx", explode(sequence(least(last_idx, lit(0)), last_idx)))
        .select(
            *FRAME_KEY,
            "feature.name",
            "value_idx",
            feat.kind(feature).alias("kind"),
            get("feature.int64_list", "value_idx").alias("int_value"),
            get("feature.float_list", "value_idx").alias("float_value"),
            get("feature.bytes_list", "value_idx").alias("bytes_md5"),
        )
    )


def feature_census(tree: FileTree) -> DataFrame:
    """Aggregate occurrence and value counts by feature name and kind."""
    summaries = _read_valid_examples(tree).select(*FRAME_KEY, _feature_summary())
    return (
        tree.once(summaries, *FRAME_KEY)
        .select("rel_path", inline("outline"))
        .groupBy("name", "kind")
        .agg(
            count("*").alias("n_examples"),
            count_distinct("rel_path").alias("n_shards"),
            F.min("length").cast("bigint").alias("min_values"),
            F.max("length").cast("bigint").alias("max_values"),
            F.sum("length").alias("total_values"),
        )
    )


def shard_class_mix(tree: FileTree) -> DataFrame:
    """Report how each class is distributed across the shards of each top-level folder."""
    labelled = extract_label(_read_valid_examples(tree, [feat.LABEL]))
    records = tree.once(
        labelled.selectExpr(*FRAME_KEY, "coalesce(folder, '') AS folder", "class_id")
    )
    # Both windows run over pre-aggregated counts (one row per class), not individual records.
    is_single_class = count("*").over(Window.partitionBy("rel_path")) == 1
    share = col("n_records") / F.sum("n_records").over(Window.partitionBy("folder"))
    return (
        records.groupBy("folder", "rel_path", "class_id")
        .count()
        .withColumn("is_pure", is_single_class)
        .groupBy("folder", "class_id")
        .agg(
            F.sum("count").alias("n_records"),
            count("*").alias("n_shards"),
            count_if("is_pure").alias("n_pure_shards"),
            F.max("count").alias("max_per_shard"),
        )
        .withColumn("share", share)
    )


def images_per_class(tree: FileTree) -> DataFrame:
    """Count the records with an image and estimate the number of distinct images, per class."""
    image = feat.get_bytes_value(feat.IMAGE)
    labelled = extract_label(
        _read_valid_examples(tree, [feat.LABEL, feat.IMAGE])
    ).where(image.isNotNull())
    records = tree.once(
        labelled.select(*FRAME_KEY, "class_id", xxhash64(image).alias("image"))
    )
    approx_distinct = hll_sketch_estimate(hll_sketch_agg("image", _SKETCH_BITS))
    return records.groupBy("class_id").agg(
        count("*").alias("n_records"),
        least(approx_distinct, count("*")).alias("approx_images"),
    )


def audit_image_examples(tree: FileTree) -> DataFrame:
    """Find required features that are missing, mistyped, empty or inconsistent with the image.

    Base features are always required. Background features are required if any of them is present.
    """
    required_features = feat.BASE_FEATURES | feat.BACKGROUND_FEATURES
    examples = _read_valid_examples(tree, required_features).select(
        *FRAME_KEY,
        _feature_summary(),
        feat.get_int64_value(feat.WIDTH).alias("stated_width"),
        feat.get_int64_value(feat.HEIGHT).alias("stated_height"),
        feat.get_bytes_value(feat.IMAGE).alias("content"),
    )

    def build_kind_map(fields: dict[str, str]) -> Column:
        kinds = [field.removesuffix("_list") for field in fields.values()]
        return map_from_arrays(lit(list(fields)), lit(kinds))

    has_background = arrays_overlap("outline.name", lit(list(feat.BACKGROUND_FEATURES)))
    expected_kinds = when(has_background, build_kind_map(required_features)).otherwise(
        build_kind_map(feat.BASE_FEATURES)
    )
    problem_expr = f"""CASE WHEN found IS NULL THEN 'missing'
        WHEN found.kind != kind THEN 'wrong_kind'
        WHEN found.length = 0 THEN 'empty'
        WHEN feature = '{feat.IMAGE}' AND outcome != 'ok' THEN 'unreadable'
        WHEN feature = '{feat.WIDTH}' AND stated_width != width THEN 'mismatch'
        WHEN feature = '{feat.HEIGHT}' AND stated_height != height THEN 'mismatch' END AS problem"""
    problems = (
        probe_jpeg(examples)
        .withColumn("by_name", map_from_arrays("outline.name", "outline"))
        .select("*", explode(expected_kinds).alias("feature", "kind"))
        .withColumn("found", expr("by_name[feature]"))
        .selectExpr(*FRAME_KEY, "feature", problem_expr)
    )
    return tree.once(problems.where("problem IS NOT NULL"))


def audit_packed_sources(tree: FileTree, images: FileTree) -> DataFrame:
    """Count, per shard, the Examples that still match their source file in ``images``.

    Both sides are reduced to SHA-256 digests before the join, so no image data is shuffled.
    """
    packed_digests = _read_valid_examples(tree, [feat.FILENAME, feat.IMAGE]).select(
        *FRAME_KEY,
        feat.get_text_value(feat.FILENAME).alias("filename"),
        unhex(sha2(feat.get_bytes_value(feat.IMAGE), 256)).alias("packed"),
    )
    source_digests = images.read().selectExpr(
        "rel_path AS filename",
        "true AS is_listed",
        "unhex(sha2(content, 256)) AS current",
    )
    verdict_expr = """CASE WHEN filename IS NULL OR packed IS NULL THEN 'unnamed'
                      WHEN is_listed IS NULL THEN 'gone'
                      WHEN current IS NULL THEN 'unknown'
                      WHEN current != packed THEN 'changed'
                      ELSE 'same' END AS verdict"""
    verdicts = ("unnamed", "gone", "unknown", "changed", "same")
    return (
        salted_join(
            materialize(tree.once(packed_digests)),
            images.once(source_digests),
            ["filename"],
        )
        .selectExpr("rel_path", verdict_expr)
        .groupBy("rel_path")
        .agg(
            count("*").alias("n_examples"),
            *(
                expr(f"count_if(verdict = '{verdict}') AS n_{verdict}")
                for verdict in verdicts
            ),
        )
    )
