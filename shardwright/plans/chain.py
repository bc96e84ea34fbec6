"""Pipelines that combine several of the convert, pack, split and merge steps."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shardwright.defaults import BACKGROUND_MARKER
from shardwright.operators.image_options import ImageOptions, ImageOptionsLike
from shardwright.operators.inspection import inspect_images
from shardwright.operators.joins import lookup_join
from shardwright.operators.numbering import number_rows_by_hash
from shardwright.plans.convert import convert_in_table, hdr_to_jpeg
from shardwright.plans.merge import MergeOptions, balanced_merge
from shardwright.plans.pack import PackOptions, images_to_tfrecords, load_examples
from shardwright.plans.results import JobResult, Report
from shardwright.plans.shard_plan import ShardPlan
from shardwright.plans.split import assign_class_files, split_by_class
from shardwright.scratch import materialize
from shardwright.sources.records import tree_from_written_shards
from shardwright.sources.trees import FolderTree, Source, open_tree
from shardwright.storage import Folder, Location

_RECORDS_PER_WORK_SHARD = 256


def hdr_to_balanced_shards(
    spark: SparkSession,
    source: Source,
    output: Location,
    labels: DataFrame,
    work_dir: Location,
    merge_options: MergeOptions = MergeOptions(),
    image_options: ImageOptionsLike = (),
    resume: bool = False,
) -> JobResult:
    """Run convert, pack, split and merge, with each job reading the previous job's output.

    ``labels`` maps each capture ``folder`` to a ``class_id``; unlabelled folders are converted but
    not packed. Intermediate outputs remain in ``work_dir`` as ``jpeg``, ``packed`` and ``classes``.
    """
    output = Folder(output)
    captures = open_tree(spark, source)
    jpeg_dir, packed_dir, classes_dir = (
        Folder(work_dir) / name for name in ("jpeg", "packed", "classes")
    )
    convert_result = hdr_to_jpeg(spark, captures, jpeg_dir, image_options, resume)
    listing = convert_result.written.selectExpr(
        "out_path AS rel_path", "folder", "jpeg_bytes AS size_bytes", "'ok' AS outcome"
    )
    label_report = Report.of("label", _label_by_folder(listing, labels))
    pack_options = PackOptions(shard_size=_RECORDS_PER_WORK_SHARD, image_class=None)
    images = FolderTree(label_report.accepted, jpeg_dir)
    pack_result = images_to_tfrecords(spark, images, packed_dir, pack_options, resume)
    split_result = split_by_class(
        spark,
        tree_from_written_shards(pack_result.written, packed_dir),
        classes_dir,
        resume=resume,
    )
    class_files = tree_from_written_shards(split_result.written, classes_dir)
    merge_result = balanced_merge(spark, class_files, output, merge_options, resume)
    reports = [
        convert_result.report,
        label_report,
        pack_result.report,
        split_result.report,
        merge_result.report,
    ]
    return JobResult(merge_result.written, reports)


def hdr_to_tfrecords(
    spark: SparkSession,
    source: Source,
    output: Location,
    pack_options: PackOptions = PackOptions(),
    image_options: ImageOptionsLike = (),
    resume: bool = False,
) -> JobResult:
    """Convert and pack in one job. Records use the JPEG filenames a conversion would write."""
    output = Folder(output)
    image_options = ImageOptions.parse(image_options)
    jpegs, convert_report = convert_in_table(open_tree(spark, source), image_options)
    pack_result = images_to_tfrecords(spark, jpegs, output, pack_options, resume)
    return JobResult(pack_result.written, [convert_report, pack_result.report])


def images_to_class_dirs(
    spark: SparkSession,
    source: Source,
    output: Location,
    labels: DataFrame,
    file_filter: str = "",
    file_blacklist: str | None = BACKGROUND_MARKER,
) -> JobResult:
    """Pack and split in one job, writing a single-record file per image, ready for merging.

    ``labels`` maps each capture ``folder`` to a ``class_id``.
    """
    output = Folder(output)
    tree = open_tree(spark, source)
    inspected = materialize(
        inspect_images(tree, file_filter, file_blacklist, keep=["folder"])
    )
    report = Report.of("pack", _label_by_folder(inspected, labels))
    numbered = number_rows_by_hash(
        report.accepted, "class_idx", ["rel_path"], ["class_id"]
    )
    images = tree.narrow_to(report.accepted)
    loader = partial(load_examples, images=images, by_shard=False)
    return ShardPlan(assign_class_files(numbered), loader, [report]).publish(output)


def _label_by_folder(outcomes: DataFrame, labels: DataFrame) -> DataFrame:
    outcome = expr(
        "if(outcome = 'ok' AND class_id IS NULL, 'unlabelled_folder', outcome)"
    )
    labelled = lookup_join(outcomes, labels.select("folder", "class_id"), ["folder"])
    return labelled.withColumn("outcome", outcome)
