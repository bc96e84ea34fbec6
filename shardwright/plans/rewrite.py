"""Repair and extend existing shards. Input shards are never modified."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    when,
)

from shardwright.defaults import DEFAULT_BACKGROUND_LABEL, DEFAULT_REMAP
from shardwright.functions import features as feat
from shardwright.functions.paths import (
    is_shard,
    manifest_path,
    apply_remap,
    validate_remap,
)
from shardwright.operators import examples
from shardwright.operators.images import probe_jpeg
from shardwright.operators.inspection import FRAME_LOCATION_COLUMNS
from shardwright.operators.joins import lookup_join, salted_join
from shardwright.operators.numbering import (
    assign_shards,
    count_shard_records,
    number_rows,
    require_positive,
)
from shardwright.plans.pack import SHARD_SUFFIX
from shardwright.plans.results import JobResult, Report
from shardwright.plans.shard_plan import ShardPlan
from shardwright.scratch import materialize
from shardwright.sinks.shards import (
    partition_and_sort_by_shard,
    with_shard_records,
    write_sorted_shards,
    write_manifests,
)
from shardwright.sources.manifests import parse_manifests
from shardwright.sources.records import (
    FRAME_KEY,
    fetch_frames,
    read_examples,
    read_frames,
    record_in,
)
from shardwright.sources.trees import FileTree, Source, open_tree
from shardwright.storage import Folder, Location


def compact_shards(
    spark: SparkSession,
    source: Source,
    output: Location,
    shard_size: int,
    prefix: str = "",
    resume: bool = False,
) -> JobResult:
    """Copy every intact record into full shards with manifests, ordered by path and record index."""
    require_positive(shard_size=shard_size)
    shards = open_tree(spark, source, apart_from=Folder(output)).where(is_shard())
    outcome = expr("if(status = 'intact', 'ok', status) AS outcome")
    frames = shards.once(read_frames(shards).select(*FRAME_LOCATION_COLUMNS, outcome))
    report = Report.stored("compact", frames)
    numbered = number_rows(report.accepted, "number", FRAME_KEY)
    placements = assign_shards(
        numbered, "number", shard_size, prefix, SHARD_SUFFIX
    ).drop("number")
    placements = count_shard_records(placements, shard_size, report.n_accepted)
    loader = partial(
        fetch_frames, shards, arrange=partition_and_sort_by_shard, prune=False
    )
    plan = ShardPlan(placements.withColumn("source", col("rel_path")), loader, [report])
    return plan.publish(output, resume)


def tag_shards(
    spark: SparkSession, source: Source, output: Location, extra_args: Sequence[str]
) -> JobResult:
    """Copy a shard tree, setting ``name=text`` features on every Example.

    Each shard is rewritten by the task that reads it. Frames without a valid Example are dropped.
    ``n_replaced`` is the number of existing features that were overwritten in each record.
    """
    shards = open_tree(spark, source, apart_from=Folder(output)).where(is_shard())
    feature_names = feat.build_constant_entries(extra_args)["name"]
    n_replaced = array_size(array_intersect("features.name", feature_names)).alias(
        "n_replaced"
    )
    records = read_examples(shards, whole_files=True).select(
        *FRAME_KEY,
        "outcome",
        "features",
        n_replaced,
        col("ends_file").alias("ends_shard"),
    )
    tagged = examples.with_constant_features(records, extra_args)
    report = Report.of(
        "tag",
        write_sorted_shards(_with_original_placement(tagged), output).drop(
            "ends_shard"
        ),
    )
    return JobResult(report.accepted, [report])


def add_backgrounds_to_shards(
    spark: SparkSession,
    source: Source,
    output: Location,
    images: Source,
    background_remap: str = DEFAULT_REMAP,
    background_class: int = DEFAULT_BACKGROUND_LABEL,
) -> JobResult:
    """Copy a shard tree, backfilling missing backgrounds from ``images``.

    Each background is looked up by the Example's remapped filename. ``action`` records whether it
    was ``kept``, ``added`` or ``not_found``.
    """
    validate_remap(background_remap)
    shards = open_tree(spark, source, apart_from=Folder(output)).where(is_shard())
    has_background = feat.get_bytes_value(feat.BG_IMAGE).isNotNull()
    background_path = when(
        ~has_background,
        apply_remap(background_remap, feat.get_text_value(feat.FILENAME)),
    )
    records = read_examples(shards, [feat.FILENAME, feat.BG_IMAGE]).select(
        *FRAME_LOCATION_COLUMNS,
        "outcome",
        has_background.alias("is_complete"),
        background_path.alias("bg_filename"),
    )
    report = Report.stored("backgrounds", shards.once(records))

    load_frames = partial(
        fetch_frames, shards, arrange=partition_and_sort_by_shard, prune=False
    )
    placements = with_shard_records(_with_original_placement(report.accepted))
    loaded = open_tree(spark, images).fetch(
        placements, "bg_filename", "bg_content", arrange=load_frames
    )
    action = expr(
        "if(is_complete, 'kept', if(bg_content IS NULL, 'not_found', 'added'))"
    )
    loaded = loaded.withColumns({"action": action, "record": record_in("frame")})
    decoded = examples.decode_examples(loaded.drop("frame", "is_complete")).drop(
        "n_features"
    )
    backfilled = examples.attach_background(decoded, background_class)
    return JobResult(write_sorted_shards(backfilled, output), [report])


def repack_changed_images(
    spark: SparkSession, source: Source, output: Location, images: Source
) -> JobResult:
    """Rewrite only the shards that contain a stale image, preserving their relative paths.

    An image is stale if its filename refers to a readable JPEG in ``images`` with different bytes.
    Its record gets the new bytes and dimensions, and the ``action`` ``repacked``. All other records
    are ``copied``, and corrupt frames are dropped. The reports cover the sources and the frames.
    """
    shards = open_tree(spark, source, apart_from=Folder(output)).where(is_shard())
    image_tree = open_tree(spark, images)
    records = read_examples(shards, [feat.FILENAME, feat.IMAGE]).select(
        *FRAME_LOCATION_COLUMNS,
        expr("if(status = 'intact', 'ok', status) AS outcome"),
        feat.get_text_value(feat.FILENAME).alias("filename"),
        feat.digest(feat.get_bytes_value(feat.IMAGE)).alias("packed"),
    )
    frame_report = Report.stored("frames", shards.once(records))
    source_report = Report.stored(
        "sources", _probe_current_sources(image_tree, frame_report.accepted)
    )

    joined = salted_join(frame_report.accepted, source_report.accepted, ["filename"])
    changed_filename = when(col("packed") != col("current"), col("filename"))
    flagged = materialize(
        joined.withColumn("filename", changed_filename).drop("packed", "current")
    )
    stale_paths = flagged.where("filename IS NOT NULL").select("rel_path").distinct()
    placements = with_shard_records(
        _with_original_placement(
            lookup_join(flagged, stale_paths, ["rel_path"], "semi")
        )
    )

    stale_shards = shards.narrow_to(stale_paths)
    load_frames = partial(
        fetch_frames, stale_shards, arrange=partition_and_sort_by_shard, prune=False
    )
    loaded = image_tree.fetch(placements, "filename", "content", arrange=load_frames)
    return JobResult(
        write_sorted_shards(_replace_images(loaded), output),
        [source_report, frame_report],
    )


def _probe_current_sources(image_tree: FileTree, records: DataFrame) -> DataFrame:
    """Return the header fields and ``current`` digest of each file referenced by ``filename``."""
    referenced_paths = records.select(col("filename").alias("rel_path")).distinct()
    files = image_tree.narrow_to(referenced_paths).read()
    hashed = files.select(
        "rel_path", feat.digest(col("content")).alias("current"), "content"
    )
    headers = image_tree.once(probe_jpeg(hashed)).join(
        referenced_paths, "rel_path", "semi"
    )
    return headers.selectExpr(
        "rel_path AS filename", "outcome", "current", "width", "height"
    )


def _replace_images(loaded: DataFrame) -> DataFrame:
    """Convert each ``frame`` to a ``record``, replacing its image where ``content`` is not null."""
    is_stale = isnotnull("content")
    feature_columns = {
        feat.IMAGE: "content",
        feat.WIDTH: "width",
        feat.HEIGHT: "height",
    }
    feature_values = {name: col(column) for name, column in feature_columns.items()}
    flagged = loaded.withColumns(
        {
            "action": when(is_stale, "repacked").otherwise("copied"),
            "record": when(is_stale, record_in("frame")),
        }
    )
    updated = examples.with_features(
        examples.decode_examples(flagged), feat.build_image_entries(feature_values)
    )
    encoded = examples.encode_examples(
        updated.drop("content", "width", "height", "n_features")
    )
    return encoded.withColumn("record", coalesce("record", record_in("frame"))).drop(
        "frame"
    )


def _with_original_placement(records: DataFrame) -> DataFrame:
    return records.withColumns({"shard": col("rel_path"), "pos": col("record_idx")})


def restore_manifests(
    spark: SparkSession, source: Source, output: Location
) -> JobResult:
    """Write a manifest for each shard that has records but no valid manifest.

    Its sources are the filenames stored in the records. ``output`` may be the shard tree itself.
    If several shards map to the same manifest path, the one whose path sorts last is used.
    """
    output = Folder(output)
    tree = open_tree(spark, source)
    valid_manifests = parse_manifests(tree).where("outcome = 'ok'")
    shards = tree.where(is_shard())
    shard_paths = shards.names().withColumn("manifest_path", manifest_path())
    unmatched_shards = materialize(
        shard_paths.join(valid_manifests, "manifest_path", "anti")
    )

    frames = read_examples(shards.narrow_to(unmatched_shards), [feat.FILENAME]).where(
        "status = 'intact'"
    )
    filename = feat.get_text_value(feat.FILENAME).alias("source")
    entries = materialize(shards.once(frames.select(*FRAME_KEY, filename)))

    record_counts = entries.groupBy("rel_path").agg(count("*").alias("num_files"))
    outcome = """CASE WHEN num_files IS NULL THEN 'no_records'
        WHEN rel_path < max(if(num_files > 0, rel_path, NULL)) OVER (PARTITION BY manifest_path)
        THEN 'superseded' ELSE 'ok' END AS outcome"""
    outcomes = unmatched_shards.join(record_counts, "rel_path", "left").selectExpr(
        "*", outcome
    )
    report = Report.stored("restore", outcomes)
    accepted_entries = lookup_join(
        entries, report.accepted.select("rel_path"), ["rel_path"], "semi"
    )
    write_manifests(_with_original_placement(accepted_entries), output)
    return JobResult(report.accepted, [report])
