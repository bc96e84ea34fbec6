"""Merge classes into balanced, shuffled shards."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array, broadcast, col, count, expr, forall, row_number

from shardwright.defaults import DEFAULT_QUOTA, DEFAULT_SEED
from shardwright.functions.class_filters import parse_class_filter
from shardwright.functions.paths import (
    is_safe_relative_path,
    is_shard,
    replace_extension,
)
from shardwright.operators import sampling
from shardwright.operators.inspection import inspect_first_frames, inspect_shards
from shardwright.operators.joins import (
    fits_broadcast,
    lookup_join,
    bloom_prefilter,
    total_bytes,
)
from shardwright.operators.numbering import (
    assign_shards,
    count_shard_records,
    require_positive,
)
from shardwright.operators.selection import filter_classes
from shardwright.plans.results import JobResult, Report
from shardwright.plans.shard_plan import Loader, ShardPlan
from shardwright.scratch import materialize, materialize_measured
from shardwright.sinks.shards import partition_and_sort_by_shard
from shardwright.sources.manifests import explode_manifest_sources, parse_manifests
from shardwright.sources.records import FRAME_KEY, fetch_frames
from shardwright.sources.trees import (
    FileTree,
    Source,
    TableTree,
    join_bytes,
    open_tree,
    scan_class_dirs,
)
from shardwright.storage import Folder, Location


@dataclass(frozen=True)
class MergeOptions:
    """Options for class selection, sampling and sharding.

    Attributes:
        class_filter: The classes to merge, such as ``32,50-52``. Empty selects all classes.
        prefix: Shards are named ``<prefix>00000`` and so on, without an extension.
        shard_size: Records per shard; only the last shard may have fewer.
        max_count: Samples per class. Smaller classes are oversampled to reach it. None uses the
            size of the largest class, so that every record is sampled.
        seed: Random seed. The same seed and input produce byte-identical shards.
    """

    class_filter: str = ""
    prefix: str = ""
    shard_size: int = 1
    max_count: int | None = DEFAULT_QUOTA
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        parse_class_filter(self.class_filter)
        require_positive(shard_size=self.shard_size)
        if self.max_count is not None:
            require_positive(max_count=self.max_count)

    def quota_for(self, catalog: DataFrame) -> int:
        return self.max_count or sampling.largest_class_size(catalog)


def balanced_merge(
    spark: SparkSession,
    source: Source,
    output: Location,
    options: MergeOptions = MergeOptions(),
    resume: bool = False,
) -> JobResult:
    """Sample equally from every class folder and write the samples as shards with manifests.

    Each sample copies the first record of its file. Unreadable records are reported and still count
    toward the quota. ``resume`` finishes an interrupted run without rewriting its completed shards.
    """
    class_files = scan_class_dirs(spark, source, Folder(output), options.class_filter)
    return plan_merge(class_files, options).publish(output, resume)


def plan_merge(class_files: FileTree, options: MergeOptions) -> ShardPlan:
    """Build the merge plan, sampling by path alone so that unsampled files are never opened."""
    tree = class_files.transform(
        lambda files: filter_classes(files, options.class_filter)
    )
    catalog, n_files = materialize_measured(tree.names("class_id"), count("*"))
    quota = options.quota_for(catalog)
    samples = sampling.balance_classes(
        catalog, ["rel_path"], quota, options.seed, n_rows=n_files
    )
    arrivals = sampling.assign_arrival_times(samples, options.seed, quota=quota)

    located, loader = fetch_first_records(arrivals, tree, max_repeats=quota)
    ordered = sampling.order_by_arrival_time(located, usable=expr("outcome = 'ok'"))
    assignments = assign_shards(
        ordered, "usable_seq", options.shard_size, options.prefix
    )
    report = Report.stored("merge", assignments.drop("usable_seq"))
    assignments = count_shard_records(
        report.accepted, options.shard_size, report.n_accepted
    )
    return ShardPlan(
        assignments.withColumn("source", col("rel_path")), loader, [report]
    )


def fetch_first_records(
    samples: DataFrame, tree: FileTree, max_repeats: int | None
) -> tuple[DataFrame, Loader]:
    """Return the samples with their ``outcome`` and record location, and a loader for the records.

    ``samples`` is scanned several times. A table-backed tree is scanned only once, because the
    sampled records are materialized during that scan.
    """
    is_table = isinstance(tree, TableTree)
    first_frames = tree.once(
        inspect_first_frames(tree.narrow_to(samples), keep_bytes=is_table), "rel_path"
    )
    size_metrics = array(
        total_bytes(first_frames.drop("frame")), total_bytes(first_frames)
    )
    first_frames, (metadata_size, full_size) = materialize_measured(
        first_frames, size_metrics
    )
    located = lookup_join(
        samples,
        first_frames.drop("frame"),
        ["rel_path"],
        "left",
        metadata_size,
        max_repeats,
    )

    def load_frames(assignments: DataFrame, prune: bool = False) -> DataFrame:
        if not is_table:
            return fetch_frames(tree, assignments, partition_and_sort_by_shard)
        frames = first_frames.select("rel_path", "frame")
        if fits_broadcast(frames, full_size):
            joined = partition_and_sort_by_shard(assignments).join(
                broadcast(frames), "rel_path", "left"
            )
            return joined.sortWithinPartitions("shard", "pos")
        frames = bloom_prefilter(frames, assignments, ["rel_path"]) if prune else frames
        return join_bytes(
            assignments, frames, ["rel_path"], partition_and_sort_by_shard, max_repeats
        )

    return located.fillna({"outcome": "absent"}), load_frames


def replay_merges(
    spark: SparkSession,
    manifests: Source,
    output: Location,
    sources: Source | None = None,
    resume: bool = False,
) -> JobResult:
    """Rebuild merged shards from their manifests, which are the only record of what was sampled.

    A manifest is treated as merge output if all its entries are shard paths. Its shard is rebuilt
    from the first record of each entry, looked up in ``sources`` or, by default, in the manifests'
    tree. Missing or unreadable sources are reported and omitted from the shard and its new manifest.
    """
    tree = open_tree(spark, manifests, apart_from=Folder(output))
    parsed_manifests = parse_manifests(tree).withColumn(
        "shard", replace_extension("", "manifest_path")
    )
    entries = explode_manifest_sources(
        parsed_manifests.where(
            is_safe_relative_path("shard") & forall("sources", is_shard)
        )
    )
    samples = materialize(
        entries.select("shard", "pos", "source", col("source").alias("rel_path"))
    )
    source_tree = (
        tree
        if sources is None
        else open_tree(spark, sources, apart_from=Folder(output))
    )
    located, loader = fetch_first_records(samples, source_tree, max_repeats=None)
    report = Report.stored("replay", located)
    contiguous_pos = (
        row_number().over(Window.partitionBy("shard").orderBy("pos")).cast("bigint") - 1
    )
    plan = ShardPlan(
        report.accepted.withColumn("pos", contiguous_pos),
        loader,
        [report],
        is_series=False,
    )
    return plan.publish(output, resume)


def rebalance_shards(
    spark: SparkSession,
    source: Source,
    output: Location,
    options: MergeOptions = MergeOptions(),
    resume: bool = False,
) -> JobResult:
    """Split and merge in one job, sampling records directly from shards.

    This avoids a class tree's one-file-per-record layout and is the recommended way to balance
    large datasets. As in a merge, class IDs must fit in 32 bits.
    """
    tree = open_tree(spark, source, apart_from=Folder(output))
    outcome = "if(outcome = 'ok' AND try_cast(class_id AS int) IS NULL, 'oversized_label', outcome)"
    records = inspect_shards(tree, options.class_filter).withColumn(
        "outcome", expr(outcome)
    )
    report = Report.stored("rebalance", records)

    quota = options.quota_for(report.accepted)
    samples = sampling.balance_classes(
        report.accepted, FRAME_KEY, quota, options.seed, n_rows=report.n_accepted
    )
    ordered = sampling.interleave_classes(samples, options.seed, quota=quota)
    assignments = assign_shards(ordered, "seq", options.shard_size, options.prefix)
    assignments, n_samples = materialize_measured(assignments, count("*"))
    assignments = count_shard_records(assignments, options.shard_size, n_samples)

    loader = partial(
        fetch_frames,
        tree.where(is_shard()),
        arrange=partition_and_sort_by_shard,
        max_repeats=quota,
    )
    plan = ShardPlan(
        assignments.withColumn("source", col("rel_path")), loader, [report]
    )
    return plan.publish(output, resume)
