"""Execute a table of pack or merge runs as a single Spark job.

Runs are joined to the files, so the number of input scans does not depend on the number of runs.
Run 7 writes its shards to ``run_7/`` and its counts to ``run_7.report.json``. A run with invalid
arguments is rejected and produces only a report. Null arguments fall back to their defaults.
"""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    format_string,
    greatest,
    isnull,
    lit,
    map_from_entries,
    min_by,
    regexp_replace,
    sort_array,
    struct,
    to_json,
    when,
)

from shardwright.defaults import DEFAULT_SEED
from shardwright.functions import paths
from shardwright.functions.class_filters import parse_class_filter_column
from shardwright.functions.features import build_constant_entries
from shardwright.operators.inspection import inspect_images
from shardwright.operators.joins import lookup_join, salted_join
from shardwright.operators.numbering import assign_shards, number_rows_by_hash
from shardwright.operators.sampling import (
    balance_classes,
    order_by_arrival_time,
    assign_arrival_times,
)
from shardwright.operators.selection import join_classes_to_ranges, matches_path_filter
from shardwright.plans.merge import MergeOptions, fetch_first_records
from shardwright.plans.pack import (
    SHARD_SUFFIX,
    PackOptions,
    load_examples,
    plan_stats_aggregates,
    find_correctly_packed,
)
from shardwright.plans.results import JobResult, Report
from shardwright.plans.shard_plan import ShardPlan
from shardwright.scratch import materialize
from shardwright.sinks.files import write_files
from shardwright.sources.trees import FileTree, Source, open_tree, scan_class_dirs
from shardwright.storage import Folder, Location

PACK_RUNS_SCHEMA = """run_id bigint, input_dir string, prefix string, shard_size int,
    image_class bigint, file_filter string, file_blacklist string, include_background boolean,
    background_remap string, background_class bigint, extra_args array<string>"""
MERGE_RUNS_SCHEMA = """run_id bigint, class_filter string, prefix string, shard_size int,
    max_count int"""


def pack_all_runs(
    spark: SparkSession,
    source: Source,
    output: Location,
    runs: DataFrame,
    resume: bool = False,
) -> JobResult:
    """Pack the images under each run's ``input_dir``. ``runs`` follows :data:`PACK_RUNS_SCHEMA`.

    See :class:`PackOptions` for the meaning of the other columns. Backgrounds may be anywhere in
    the tree.
    """
    output = Folder(output)
    tree = open_tree(spark, source)
    run_report = Report.of("runs", validate_pack_runs(runs))
    n_runs = run_report.counts.get("ok", 0)

    matched = materialize(match_images_to_runs(tree, run_report.accepted))
    images = tree.narrow_to(matched)
    headers = inspect_images(images, exclude=None)
    outcomes = salted_join(matched, headers, ["rel_path"], "inner", max_repeats=n_runs)
    plan_bytes, _ = plan_stats_aggregates(col("rel_path"), *map(col, matched.columns))
    report = Report.stored("pack", outcomes, plan_bytes)

    numbered = number_rows_by_hash(
        report.accepted, "number", ["rel_path"], within=["run_id"]
    )
    placements = _assign_run_shards(numbered, "number", SHARD_SUFFIX)
    source_kwargs = {"images": images, "backgrounds": tree, "max_repeats": n_runs}
    loader = partial(load_examples, **source_kwargs, plan_bytes=report.measures[0])
    plan = ShardPlan(
        placements,
        loader,
        [run_report, report],
        partial(find_correctly_packed, **source_kwargs),
    )
    return _write_shards_and_reports(plan, output, resume)


def validate_pack_runs(runs: DataFrame) -> DataFrame:
    """Fill in defaults and add an ``outcome`` column: ``ok`` or the rejection reason."""
    rejection_reason = expr(
        """CASE WHEN nullif(input_dir, '') IS NULL THEN 'refused_input_dir'
                WHEN shard_size < 1 THEN 'refused_shard_size' END"""
    )
    return _with_outcome(_with_defaults(runs, PackOptions()), rejection_reason)


def match_images_to_runs(tree: FileTree, runs: DataFrame) -> DataFrame:
    """Return a row per accepted run and JPEG path that it selects, with the values to store.

    Each file is exploded into its ancestor folders, which allows an equi-join on ``input_dir``.
    """
    jpegs = tree.where(paths.has_extension(paths.JPEG_EXTENSIONS)).names()
    jpegs_by_ancestor = jpegs.withColumn(
        "input_dir", explode(paths.get_ancestor_folders())
    )
    normalized_runs = runs.withColumns(
        {
            "input_dir": expr("trim(TRAILING '/' FROM input_dir)"),
            "constants": build_constant_entries(col("extra_args")),
        }
    )
    background_path = paths.apply_remap(col("background_remap"))
    return (
        lookup_join(jpegs_by_ancestor, normalized_runs, ["input_dir"], "inner")
        .where(matches_path_filter(col("file_filter"), col("file_blacklist")))
        .select(
            "run_id",
            "rel_path",
            "prefix",
            "shard_size",
            col("image_class").alias("class_id"),
            "constants",
            when(col("include_background"), background_path).alias("bg_filename"),
            "background_class",
        )
    )


def merge_all_runs(
    spark: SparkSession,
    source: Source,
    output: Location,
    runs: DataFrame,
    seed: int = DEFAULT_SEED,
    resume: bool = False,
) -> JobResult:
    """Build an independently sampled, class-balanced dataset per row of :data:`MERGE_RUNS_SCHEMA`.

    The columns have the same meaning as in :class:`MergeOptions`, but sizes below 1 are clamped to 1.
    """
    tree = scan_class_dirs(spark, source, apart_from=Folder(output))
    run_report = Report.of("runs", validate_merge_runs(runs))
    quota_stats = run_report.accepted.agg(
        F.max("max_count"), F.sum("max_count")
    ).first()
    max_quota, total_quota = (value or 1 for value in quota_stats)

    files = materialize(tree.names("class_id"))
    run_classes = materialize(
        join_classes_to_ranges(files.select("class_id").distinct(), run_report.accepted)
    )
    catalog = lookup_join(files, run_classes, ["class_id"], "inner")
    sampling_kwargs = {"quota": max_quota, "seed": seed, "within": ["run_id"]}
    samples = balance_classes(
        catalog, ["rel_path"], own_quota="max_count", **sampling_kwargs
    )

    timed_samples = assign_arrival_times(samples.drop("max_count"), **sampling_kwargs)
    first_records, loader = fetch_first_records(
        timed_samples, tree, max_repeats=total_quota
    )
    ordered = order_by_arrival_time(
        first_records, ["run_id"], usable=expr("outcome = 'ok'")
    )
    report = Report.stored("merge", _assign_run_shards(ordered, "usable_seq", ""))
    return _write_shards_and_reports(
        ShardPlan(report.accepted, loader, [run_report, report]), output, resume
    )


def validate_merge_runs(runs: DataFrame) -> DataFrame:
    """Fill in defaults, parse each class filter into ``ranges``, and add an ``outcome`` column."""
    clamped_sizes = {
        name: greatest(name, lit(1)) for name in ("shard_size", "max_count")
    }
    normalized_runs = _with_defaults(runs, MergeOptions()).withColumns(clamped_sizes)
    parsed = normalized_runs.withColumn(
        "ranges", parse_class_filter_column("class_filter")
    ).drop("class_filter")
    return _with_outcome(parsed, when(isnull("ranges"), "refused_class_filter"))


def folder_labels(pack_runs: DataFrame) -> DataFrame:
    """Return each ``folder`` with the ``class_id`` of the first pack run with that exact ``input_dir``."""
    label = min_by(coalesce("image_class", lit(PackOptions.image_class)), "run_id")
    runs_with_dir = pack_runs.where("input_dir IS NOT NULL")
    return runs_with_dir.groupBy(col("input_dir").alias("folder")).agg(
        label.alias("class_id")
    )


def run_relative_shard() -> Column:
    """Return a written row's ``shard`` path relative to its run folder."""
    return regexp_replace("shard", r"\A[^/]*/", "")


def _with_defaults(runs: DataFrame, options: PackOptions | MergeOptions) -> DataFrame:
    defaults = asdict(options) | {"extra_args": []}
    return runs.withColumns(
        {
            name: coalesce(name, lit(defaults[name]))
            for name in runs.columns
            if name in defaults
        }
    )


def _with_outcome(runs: DataFrame, rejection_reason: Column) -> DataFrame:
    unsafe_prefix_reason = when(
        ~paths.is_safe_relative_path(concat("prefix", lit("0"))), "refused_prefix"
    )
    return runs.withColumn(
        "outcome", coalesce(rejection_reason, unsafe_prefix_reason, lit("ok"))
    )


def _assign_run_shards(df: DataFrame, number_column: str, suffix: str) -> DataFrame:
    run_prefix = format_string("run_%d/%s", "run_id", "prefix")
    placements = assign_shards(df, number_column, col("shard_size"), run_prefix, suffix)
    return placements.withColumn("source", col("rel_path")).drop(
        number_column, "prefix", "shard_size"
    )


def _write_shards_and_reports(
    plan: ShardPlan, output: Location, resume: bool
) -> JobResult:
    """Write the shards, then a JSON report for each run."""
    result = plan.publish(output, resume)
    run_outcomes, input_outcomes = (
        report.outcomes.select("run_id", "outcome") for report in plan.reports
    )
    counts_by_outcome = map_from_entries(
        sort_array(collect_list(struct("outcome", "count")))
    )
    counts = input_outcomes.groupBy("run_id", "outcome").count()
    summaries = counts.groupBy("run_id").agg(counts_by_outcome.alias("inputs"))
    report_files = run_outcomes.join(summaries, "run_id", "left").select(
        format_string("run_%d.report.json", "run_id").alias("out_path"),
        to_json(struct("run_id", "outcome", "inputs")).cast("binary").alias("content"),
    )
    write_files(report_files, output)
    return result
