"""Command-line interface: ``python -m shardwright <command> --input ... --output ...``.

Each command is a function that validates its arguments and returns the job to run, so usage errors
are reported before Spark starts. The function's docstring is used as the command's help text.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from functools import partial

from pyspark.sql import SparkSession

from shardwright.functions.class_filters import parse_class_filter
from shardwright.operators.image_options import ImageOptions
from shardwright.plans import (
    chain,
    convert,
    exchange,
    merge,
    pack,
    rewrite,
    run_tables,
    split,
)
from shardwright.plans.inventory import inventory_bucket
from shardwright.plans.merge import MergeOptions
from shardwright.plans.pack import PackOptions
from shardwright.plans.results import JobResult
from shardwright.reports import captures, classes, dry_run, manifests, shards
from shardwright.scratch import read_parquet, save_table, scratch_scope
from shardwright.session import build_session
from shardwright.sources.trees import FileTree, scan_files, scan_inventory, scan_table
from shardwright.storage import Folder
from shardwright.streaming.arrivals import watch_folder, stream_table
from shardwright.streaming.files import ConvertStream, PackStream, SplitStream

JobRunner = Callable[[SparkSession], None]

REPORTS = {
    "hdr-luminance": captures.hdr_luminance,
    "jpeg-headers": captures.jpeg_headers,
    "background-coverage": captures.background_coverage,
    "verify-shards": shards.verify_shards,
    "feature-census": shards.feature_census,
    "feature-values": shards.feature_values,
    "class-mix": shards.shard_class_mix,
    "images-per-class": shards.images_per_class,
    "audit-examples": shards.audit_image_examples,
    "listed-sources": manifests.listed_sources,
    "audit-manifests": manifests.audit_manifests,
    "record-origins": manifests.trace_record_origins,
    "class-inventory": classes.class_inventory,
    "audit-classes": classes.audit_class_dirs,
    "numbering-gaps": classes.numbering_gaps,
    "record-sizes": classes.record_sizes,
    **{
        f"dry-run-{job}": partial(dry_run.count_outcomes, job)
        for job in dry_run.INSPECTIONS
    },
}

_ARGUMENT_SPECS = {
    "--skipped": dict(
        metavar="FOLDER", help="save the skipped inputs there as Parquet"
    ),
    "--resume": dict(action="store_true", help="keep what a stopped run finished"),
    "--checksums": dict(
        action="store_true", help="resume by all bytes, not by times and sizes"
    ),
    "--options": dict(
        default="", help='image options, as in --options="-tonemap -resize 50%%"'
    ),
    "--prefix": dict(default="", help="starts every shard's name"),
    "--shard-size": dict(type=int, default=1, help="records per shard (default 1)"),
    "--image-class": dict(
        type=int, default=PackOptions.image_class, help="every image's label"
    ),
    "--file-filter": dict(default="", help="pack only paths that contain this text"),
    "--file-blacklist": dict(
        default=PackOptions.file_blacklist, help="skip paths that contain it"
    ),
    "--no-blacklist": dict(
        dest="file_blacklist", action="store_const", help="skip no paths"
    ),
    "--include-background": dict(
        action="store_true", help="store each image's background too"
    ),
    "--background-remap": dict(default=PackOptions.background_remap, metavar="FROM:TO"),
    "--background-class": dict(type=int, default=PackOptions.background_class),
    "extra_args": dict(
        nargs="*", metavar="name=text", help="features to set on every record"
    ),
    "--filter": dict(
        dest="class_filter", default="", help="classes, as in --filter=-7,50-52"
    ),
    "--records-per-file": dict(
        type=int, default=1, help="a merge needs the default of 1"
    ),
    "--max-count": dict(
        type=int, default=MergeOptions.max_count, help="draws per class"
    ),
    "--match-largest": dict(
        dest="max_count", action="store_const", help="draw every file"
    ),
    "--seed": dict(type=int, default=MergeOptions.seed),
    "--packed": dict(
        required=True, metavar="TREE", help="the shards and manifests so far"
    ),
    "--images": dict(
        required=True, metavar="TREE", help="the JPEG files that records name"
    ),
    "--sources": dict(
        metavar="TREE", help="the files that were merged (default: the input)"
    ),
    "--also": dict(
        action="append", type=Folder, default=[], help="a further root; may repeat"
    ),
    "--runs": dict(
        required=True, metavar="TABLE", help="a Parquet table with one run per row"
    ),
    "--state": dict(
        required=True, metavar="FOLDER", help="where progress is kept for a restart"
    ),
    "--every": dict(metavar="INTERVAL", help='keep running, as in --every "5 minutes"'),
    "name": dict(choices=REPORTS, metavar="name", help="one of %(choices)s"),
}
_SHARD_ARGS = ("--prefix", "--shard-size")
_LABEL_ARGS = (
    "--image-class",
    "--file-filter",
    "--file-blacklist",
    "--no-blacklist",
    "extra_args",
)
_BACKGROUND_ARGS = ("--background-remap", "--background-class")
_PACK_ARGS = (*_SHARD_ARGS, *_LABEL_ARGS, "--include-background", *_BACKGROUND_ARGS)
_MERGE_ARGS = (*_SHARD_ARGS, "--filter", "--max-count", "--match-largest", "--seed")

_parser = ArgumentParser(
    "shardwright", description="Turn captured images into training shards."
)
_subparsers = _parser.add_subparsers(required=True, metavar="command")


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser.parse_args(argv)
    if args.inventory and not args.input:
        _parser.error("--inventory needs --input, the folder whose files it lists")
    try:
        run = args.command(args)
    except ValueError as error:
        _parser.error(str(error))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("shardwright").setLevel(logging.INFO)
    with scratch_scope():
        run(build_session())


def _register_command(name: str, *arg_names: str):
    def register(command: Callable[[Namespace], JobRunner]):
        subparser = _subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        input_group = subparser.add_mutually_exclusive_group(required=True)
        input_group.add_argument("--input", type=Folder, help="a folder or bucket URI")
        input_group.add_argument(
            "--input-table", type=Folder, help="a Parquet table of files instead"
        )
        subparser.add_argument(
            "--inventory", type=Folder, help="a Parquet table that lists --input"
        )
        subparser.add_argument(
            "--output", type=Folder, required=True, help="a folder or bucket URI"
        )
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENT_SPECS[arg_name])
        subparser.set_defaults(command=command)
        return command

    return register


def _options(options_cls: type, args: Namespace):
    return options_cls(
        **{
            field.name: getattr(args, field.name)
            for field in fields(options_cls)
            if field.name in args
        }
    )


def _scan_input(spark: SparkSession, args: Namespace) -> FileTree:
    if args.inventory:
        return scan_inventory(spark, args.input, args.inventory)
    return (
        scan_files(spark, args.input)
        if args.input
        else scan_table(spark, args.input_table)
    )


def _build_batch_runner(
    args: Namespace, job: Callable[..., JobResult], *job_args, lists_less=False
) -> JobRunner:
    """Build a runner for a batch job.

    Set ``lists_less`` for a job that lists only part of its input. Unless an inventory is given,
    the job then receives the ``--input`` location instead of a full file listing.
    """

    def run(spark: SparkSession) -> None:
        defer_listing = lists_less and args.input and not args.inventory
        source = args.input if defer_listing else _scan_input(spark, args)
        result = job(spark, source, args.output, *job_args)
        for report in result.reports if args.skipped else []:
            save_table(report.skipped, Folder(args.skipped) / report.step)

    return run


def _stream(args: Namespace, stream_cls: type, job_config) -> JobRunner:
    if args.inventory:
        raise ValueError("an inventory is a snapshot, and cannot be followed")

    def run(spark: SparkSession) -> None:
        job = stream_cls(spark, args.output, args.state, job_config)
        if args.input:
            watch_folder(job, args.input, args.every, apart_from=args.output)
        else:
            job.start(
                stream_table(spark, args.input_table), args.every
            ).awaitTermination()

    return run


@_register_command("convert", "--options", "--resume", "--checksums", "--skipped")
def _convert(args: Namespace) -> JobRunner:
    """Convert a tree of HDR files into a mirrored tree of JPEG files."""
    if args.checksums and not args.resume:
        raise ValueError("--checksums needs --resume")
    job_args = ImageOptions.parse(args.options), args.resume, args.checksums
    return _build_batch_runner(args, convert.hdr_to_jpeg, *job_args)


@_register_command("pack", *_PACK_ARGS, "--resume", "--skipped")
def _pack(args: Namespace) -> JobRunner:
    """Pack JPEG files into labelled shards with manifests."""
    return _build_batch_runner(
        args, pack.images_to_tfrecords, _options(PackOptions, args), args.resume
    )


@_register_command("split", "--filter", "--records-per-file", "--resume", "--skipped")
def _split(args: Namespace) -> JobRunner:
    """Split shards into one folder per class."""
    parse_class_filter(args.class_filter)
    return _build_batch_runner(
        args,
        split.split_by_class,
        args.class_filter,
        args.records_per_file,
        args.resume,
    )


@_register_command("merge", *_MERGE_ARGS, "--resume", "--skipped")
def _merge(args: Namespace) -> JobRunner:
    """Merge class folders into balanced, shuffled shards."""
    job_args = _options(MergeOptions, args), args.resume
    return _build_batch_runner(args, merge.balanced_merge, *job_args, lists_less=True)


@_register_command("rebalance", *_MERGE_ARGS, "--resume", "--skipped")
def _rebalance(args: Namespace) -> JobRunner:
    """Split and merge in one job, without a file per record."""
    return _build_batch_runner(
        args, merge.rebalance_shards, _options(MergeOptions, args), args.resume
    )


@_register_command("pack-hdr", *_PACK_ARGS, "--options", "--resume", "--skipped")
def _pack_hdr(args: Namespace) -> JobRunner:
    """Convert and pack in one job, without a JPEG tree."""
    job_args = (
        _options(PackOptions, args),
        ImageOptions.parse(args.options),
        args.resume,
    )
    return _build_batch_runner(args, chain.hdr_to_tfrecords, *job_args)


@_register_command("pack-new", "--packed", *_PACK_ARGS, "--resume", "--skipped")
def _pack_new(args: Namespace) -> JobRunner:
    """Pack only the images that no existing manifest lists."""
    return _build_batch_runner(
        args,
        pack.pack_new_images,
        args.packed,
        _options(PackOptions, args),
        args.resume,
    )


@_register_command("pack-roots", "--also", *_PACK_ARGS, "--resume", "--skipped")
def _pack_roots(args: Namespace) -> JobRunner:
    """Pack one or more trees into one set, naming each source by its whole path."""

    def job(spark: SparkSession, first_root: FileTree, *job_args) -> JobResult:
        roots = {str(args.input or args.input_table): first_root} | {
            str(root): root for root in args.also
        }
        return pack.pack_several_roots(spark, roots, *job_args)

    return _build_batch_runner(args, job, _options(PackOptions, args), args.resume)


@_register_command("repack", "--images", "--skipped")
def _repack(args: Namespace) -> JobRunner:
    """Rewrite just the shards whose source images have changed."""
    return _build_batch_runner(args, rewrite.repack_changed_images, args.images)


@_register_command("replay", "--sources", "--resume", "--skipped")
def _replay(args: Namespace) -> JobRunner:
    """Rebuild merged shards from their manifests."""
    return _build_batch_runner(args, merge.replay_merges, args.sources, args.resume)


@_register_command("refile", "--resume", "--skipped")
def _repartition_by_label(args: Namespace) -> JobRunner:
    """Split a class tree again, by the label of each record."""
    return _build_batch_runner(args, split.refile_class_dirs, args.resume)


@_register_command("append", "--state", "--filter", "--skipped")
def _append(args: Namespace) -> JobRunner:
    """Split further shards into an existing class tree."""
    parse_class_filter(args.class_filter)
    return _build_batch_runner(
        args, split.append_to_class_dirs, args.state, args.class_filter
    )


@_register_command("pack-runs", "--runs", "--resume", "--skipped")
def _pack_runs(args: Namespace) -> JobRunner:
    """Carry out a table of packing runs."""

    def job(spark: SparkSession, *locations) -> JobResult:
        runs_df = read_parquet(spark, run_tables.PACK_RUNS_SCHEMA, args.runs)
        return run_tables.pack_all_runs(spark, *locations, runs_df, args.resume)

    return _build_batch_runner(args, job)


@_register_command("merge-runs", "--runs", "--seed", "--resume", "--skipped")
def _merge_runs(args: Namespace) -> JobRunner:
    """Carry out a table of merging runs."""

    def job(spark: SparkSession, *locations) -> JobResult:
        runs_df = read_parquet(spark, run_tables.MERGE_RUNS_SCHEMA, args.runs)
        return run_tables.merge_all_runs(
            spark, *locations, runs_df, args.seed, args.resume
        )

    return _build_batch_runner(args, job)


@_register_command("compact", *_SHARD_ARGS, "--resume", "--skipped")
def _compact(args: Namespace) -> JobRunner:
    """Rewrite all intact records as full shards."""
    return _build_batch_runner(
        args, rewrite.compact_shards, args.shard_size, args.prefix, args.resume
    )


@_register_command("tag", "extra_args", "--skipped")
def _tag(args: Namespace) -> JobRunner:
    """Mirror shards with constant features set on every record."""
    return _build_batch_runner(args, rewrite.tag_shards, args.extra_args)


@_register_command("add-backgrounds", "--images", *_BACKGROUND_ARGS, "--skipped")
def _add_backgrounds(args: Namespace) -> JobRunner:
    """Mirror shards with the backgrounds that their records lack."""
    job_args = args.images, args.background_remap, args.background_class
    return _build_batch_runner(args, rewrite.add_backgrounds_to_shards, *job_args)


@_register_command("restore-manifests", "--skipped")
def _restore_manifests(args: Namespace) -> JobRunner:
    """Write manifests for the shards that lack a usable one."""
    return _build_batch_runner(args, rewrite.restore_manifests)


@_register_command("unpack", "--skipped")
def _unpack(args: Namespace) -> JobRunner:
    """Write the images stored in shards as ordinary files."""
    return _build_batch_runner(args, exchange.unpack_images)


@_register_command("to-table", "--skipped")
def _to_table(args: Namespace) -> JobRunner:
    """Save shards of packed images as a Parquet table."""
    return _build_batch_runner(args, exchange.image_shards_to_table)


@_register_command("export", "--skipped")
def _export(args: Namespace) -> JobRunner:
    """Write a table of files out as a real tree."""
    return _build_batch_runner(args, exchange.export_tree)


@_register_command("inventory")
def _inventory(args: Namespace) -> JobRunner:
    """List a bucket page by page into a Parquet table, for the --inventory of other commands."""
    if args.input_table or args.inventory:
        raise ValueError("an inventory is made by listing --input alone")

    def run(spark: SparkSession) -> None:
        inventory_bucket(spark, args.input, args.output)

    return run


@_register_command("follow-uploads", "--state", "--options", "--every")
def _stream_uploads(args: Namespace) -> JobRunner:
    """Keep a JPEG tree current from a growing table of HDR uploads."""
    options = ImageOptions.parse(args.options)
    if args.input:
        raise ValueError("uploads need ids and times, so give them with --input-table")

    def run(spark: SparkSession) -> None:
        uploads_df = stream_table(spark, args.input_table, convert.UPLOADS_SCHEMA)
        job = ConvertStream(spark, args.output, args.state, options)
        job.start(uploads_df, args.every).awaitTermination()

    return run


@_register_command("follow-images", "--state", *_SHARD_ARGS, *_LABEL_ARGS, "--every")
def _stream_images(args: Namespace) -> JobRunner:
    """Pack JPEG files as they arrive."""
    return _stream(args, PackStream, _options(PackOptions, args))


@_register_command("follow-shards", "--state", "--filter", "--every")
def _stream_shards(args: Namespace) -> JobRunner:
    """Split shards as they arrive."""
    parse_class_filter(args.class_filter)
    return _stream(args, SplitStream, args.class_filter)


@_register_command("report", "name")
def _report(args: Namespace) -> JobRunner:
    """Save a report on the input as a Parquet table, and show its first rows."""
    return lambda spark: save_table(
        REPORTS[args.name](_scan_input(spark, args)), args.output
    ).show()
