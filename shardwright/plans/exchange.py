"""Import and export data between shards, plain files and Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline_outer, lit, struct, when
from pyspark.sql.types import StructType

from shardwright.functions import features as feat
from shardwright.functions.paths import is_shard
from shardwright.operators import examples
from shardwright.operators.numbering import (
    assign_shards,
    count_shard_records,
    number_rows,
    require_positive,
)
from shardwright.plans.pack import SHARD_SUFFIX
from shardwright.plans.results import JobResult, Report
from shardwright.plans.shard_plan import ShardPlan
from shardwright.scratch import save_table
from shardwright.sinks.files import write_files
from shardwright.sinks.shards import partition_and_sort_by_shard
from shardwright.sources.records import FRAME_KEY, read_examples, read_frames, record_in
from shardwright.sources.trees import Source, join_bytes, open_tree, scan_class_dirs
from shardwright.storage import Folder, Location

IMAGE_SCHEMA = """filename string, width bigint, height bigint, channels bigint, colorspace string,
    image_format string, label bigint, image binary,
    bg_filename string, bg_label bigint, bg_image binary"""
IMAGE_FEATURE_NAMES = {
    "filename": feat.FILENAME,
    "width": feat.WIDTH,
    "height": feat.HEIGHT,
    "channels": feat.CHANNELS,
    "colorspace": feat.COLORSPACE,
    "image_format": feat.FORMAT,
    "label": feat.LABEL,
    "image": feat.IMAGE,
    "bg_filename": feat.BG_FILENAME,
    "bg_label": feat.BG_LABEL,
    "bg_image": feat.BG_IMAGE,
}


def read_typed_examples(
    spark: SparkSession,
    source: Source,
    schema: StructType | str,
    feature_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read one row per frame: ``rel_path``, ``record_idx``, ``outcome`` and the ``schema`` columns.

    Each column is read from the feature of the same name, unless overridden in ``feature_names``.
    Rows whose outcome is not ``ok`` contain no Example.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    column_to_feature = {name: name for name in schema.names} | dict(
        feature_names or {}
    )
    shards = open_tree(spark, source).where(is_shard())
    records = read_examples(shards, [column_to_feature[name] for name in schema.names])
    typed = records.select(
        *FRAME_KEY,
        "outcome",
        *examples.columns_from_features(schema, column_to_feature),
    )
    return shards.once(typed, *FRAME_KEY)


def shards_to_table(
    spark: SparkSession,
    source: Source,
    table: Location,
    schema: StructType | str,
    feature_names: Mapping[str, str] | None = None,
) -> JobResult:
    """Save the result of :func:`read_typed_examples` as a new Parquet table."""
    typed = read_typed_examples(spark, source, schema, feature_names)
    report = Report.of("decode", save_table(typed, table))
    return JobResult(report.accepted, [report])


def image_shards_to_table(
    spark: SparkSession, source: Source, table: Location
) -> JobResult:
    """Save packed images as a table with one column per base and background feature."""
    return shards_to_table(spark, source, table, IMAGE_SCHEMA, IMAGE_FEATURE_NAMES)


def table_to_tfrecords(
    df: DataFrame,
    output: Location,
    order_by: Sequence[str],
    shard_size: int,
    prefix: str = "",
    feature_names: Mapping[str, str] | None = None,
) -> JobResult:
    """Write each row as an Example to fixed-size shards, sorted by the unique key ``order_by``.

    Null columns are omitted from the Example. Rows with a null array element are rejected.
    """
    require_positive(shard_size=shard_size)
    output = Folder(output)
    features = examples.features_from_columns(df.schema, feature_names or {}).alias(
        "features"
    )
    outcome = when(examples.has_null_element(df.schema), "null_element").otherwise("ok")
    keyed = df.select(
        struct(*order_by).alias("key"), features, outcome.alias("outcome")
    )
    report = Report.stored("export", keyed.drop("features"))
    numbered = number_rows(report.accepted, "number", ["key"])
    assignments = assign_shards(
        numbered, "number", shard_size, prefix, SHARD_SUFFIX
    ).drop("number")
    assignments = count_shard_records(assignments, shard_size, report.n_accepted)

    def load_features(pending: DataFrame) -> DataFrame:
        return join_bytes(
            pending,
            keyed.drop("outcome"),
            ["key"],
            partition_and_sort_by_shard,
            max_repeats=1,
        )

    return ShardPlan(assignments, load_features, [report]).publish(output)


def class_dirs_to_table(
    spark: SparkSession, source: Source, table: Location
) -> JobResult:
    """Save each class file's path and class, and the ``status`` and ``record`` of its first frame."""
    tree = scan_class_dirs(spark, source)
    first_records = read_frames(tree, keep_bytes=True, first_only=True).select(
        "rel_path", "class_id", "status", record_in("frame").alias("record")
    )
    saved = save_table(tree.once(first_records, "rel_path"), table)
    outcomes = saved.selectExpr(
        "rel_path", "if(status = 'intact', 'ok', status) AS outcome"
    )
    return JobResult(saved, [Report.of("catalog", outcomes)])


def export_tree(spark: SparkSession, source: Source, output: Location) -> JobResult:
    """Write every file with non-null content to its relative path under ``output``."""
    tree = open_tree(spark, source, apart_from=Folder(output))
    outcome = "if(content IS NULL, 'no_content', 'ok') AS outcome"
    files = tree.once(
        tree.read().selectExpr("rel_path", outcome, "content"), "rel_path"
    )
    report = Report.of("export", write_files(files, output, path="rel_path"))
    return JobResult(report.accepted, [report])


def unpack_images(spark: SparkSession, source: Source, output: Location) -> JobResult:
    """Extract stored images and backgrounds, unchanged, to ``<shard>/<record_idx>_<role>.jpeg``.

    Filenames stored in the records are ignored, as they may be duplicates or unsafe paths.
    """
    shards = open_tree(spark, source, apart_from=Folder(output)).where(is_shard())
    role_to_feature = {"image": feat.IMAGE, "background": feat.BG_IMAGE}
    images = [
        struct(lit(role).alias("role"), feat.get_bytes_value(name).alias("content"))
        for role, name in role_to_feature.items()
    ]
    files = read_examples(shards, [feat.LABEL, *role_to_feature.values()]).select(
        *FRAME_KEY,
        "outcome",
        feat.get_int64_value(feat.LABEL).alias("label"),
        inline_outer(F.filter(array(*images), lambda image: image.content.isNotNull())),
    )
    columns = {
        "out_path": expr(
            "concat(rel_path, format_string('/%05d_', record_idx), role, '.jpeg')"
        ),
        "outcome": expr("if(outcome = 'ok' AND role IS NULL, 'no_image', outcome)"),
    }
    files = shards.once(files, *FRAME_KEY, "role").withColumns(columns)
    report = Report.of("unpack", write_files(files, output))
    return JobResult(report.accepted, [report])
