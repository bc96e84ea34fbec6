"""Pack directory trees of JPEG files into labelled TFRecord shards."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    equal_null,
    expr,
    lit,
    raise_error,
    when,
)

from shardwright.defaults import (
    BACKGROUND_MARKER,
    DEFAULT_BACKGROUND_LABEL,
    DEFAULT_LABEL,
    DEFAULT_REMAP,
)
from shardwright.functions import features as feat
from shardwright.functions import paths
from shardwright.operators import examples
from shardwright.operators.inspection import inspect_images
from shardwright.operators.joins import fits_broadcast, estimate_row_bytes
from shardwright.operators.numbering import (
    assign_shards,
    count_shard_records,
    number_rows_by_hash,
    require_positive,
)
from shardwright.operators.routing import join_in_shard_order
from shardwright.operators.selection import filter_extension, filter_path
from shardwright.plans.results import JobResult, Report
from shardwright.plans.shard_plan import ShardPlan, frames_to_placements
from shardwright.scratch import materialize
from shardwright.sinks.shards import (
    partition_and_sort_by_shard,
    merge_and_sort_by_shard,
)
from shardwright.sources.manifests import explode_manifest_sources, parse_manifests
from shardwright.sources.records import read_examples
from shardwright.sources.trees import FileTree, Source, TableTree, open_roots, open_tree
from shardwright.storage import Folder, Location

SHARD_SUFFIX = ".tfrecord"

_BACKGROUND_COLUMNS = ("bg_filename", "bg_content")
# Fixed size of a placement row: its numeric columns and the end of its shard name.
_PLACEMENT_ROW_BYTES = 64
# Up to this many duplicate rows per file are shuffled to the shard and deduplicated there.
_MAX_SHUFFLED_COPIES = 16


@dataclass(frozen=True)
class PackOptions:
    """Options for selecting, labelling and sharding images.

    Attributes:
        prefix: Shards are named ``<prefix>00000.tfrecord`` and so on.
        shard_size: Records per shard; only the last shard may be smaller.
        image_class: The label for every image. If None, the tree's ``class_id`` column is used.
        file_filter: Only paths that contain this substring are packed.
        file_blacklist: Paths that contain this substring are excluded. None excludes nothing.
        include_background: Whether to store each image's background with it.
        background_remap: The ``from:to`` replacement that maps an image path to its background path.
        background_class: The label for every background.
        extra_args: ``name=text`` features for every record. They override the base features and
            are in turn overridden by the background features.
    """

    prefix: str = ""
    shard_size: int = 1
    image_class: int | None = DEFAULT_LABEL
    file_filter: str = ""
    file_blacklist: str | None = BACKGROUND_MARKER
    include_background: bool = False
    background_remap: str = DEFAULT_REMAP
    background_class: int = DEFAULT_BACKGROUND_LABEL
    extra_args: Sequence[str] = ()

    def __post_init__(self):
        require_positive(shard_size=self.shard_size)

    def choose(self, files: DataFrame) -> DataFrame:
        """Return the files that have a JPEG extension and pass the path filters."""
        jpegs = filter_extension(files, paths.JPEG_EXTENSIONS)
        return filter_path(jpegs, self.file_filter, self.file_blacklist)


def images_to_tfrecords(
    spark: SparkSession,
    source: Source,
    output: Location,
    options: PackOptions = PackOptions(),
    resume: bool = False,
) -> JobResult:
    """Pack every selected JPEG with a readable header into shards, each with a manifest.

    ``resume`` continues an interrupted run without rewriting its completed shards.
    """
    output = Folder(output)
    return plan_packing(open_tree(spark, source), options).publish(output, resume)


def pack_several_roots(
    spark: SparkSession,
    roots: Sequence[Location] | Mapping[str, Source],
    output: Location,
    options: PackOptions = PackOptions(),
    resume: bool = False,
) -> JobResult:
    """Pack one or more trees into a single dataset, identifying each source file by its full path.

    Filters and the background remap also apply to full paths. See :func:`open_roots` for ``roots``.
    """
    output = Folder(output)
    return plan_packing(open_roots(spark, roots), options).publish(output, resume)


def pack_new_images(
    spark: SparkSession,
    source: Source,
    output: Location,
    packed: Source,
    options: PackOptions = PackOptions(),
    resume: bool = False,
) -> JobResult:
    """Incrementally pack the images not listed in any valid manifest in the ``packed`` tree.

    Each batch needs its own ``output`` folder, which may be inside ``packed``.
    """
    if not (resume or Folder(output).is_empty()):
        raise FileExistsError(
            f"{Folder(output)} is in use; choose a new folder, or resume"
        )
    tree = open_tree(spark, source)
    manifest_sources = explode_manifest_sources(
        parse_manifests(open_tree(spark, packed, apart_from=output))
    )
    packed_paths = manifest_sources.select(col("source").alias("rel_path")).distinct()
    # Force a sort-merge join: Spark estimates this side's size from its few manifests and would
    # otherwise broadcast every path they list.
    new_paths = materialize(
        tree.names().join(packed_paths.hint("merge"), "rel_path", "anti")
    )
    return plan_packing(tree, options, only=new_paths).publish(output, resume)


def plan_packing(
    tree: FileTree,
    options: PackOptions,
    first_shard: int = 0,
    only: DataFrame | None = None,
) -> ShardPlan:
    """Validate JPEG headers and assign each image a shard and position.

    Images are ordered by path hash, which is deterministic and interleaves folders. ``only``
    restricts the images, but not their backgrounds, to the paths it lists.
    """
    images = tree if only is None else tree.narrow_to(only)
    label_columns = ["class_id"] if options.image_class is None else []
    outcomes = inspect_images(
        images, options.file_filter, options.file_blacklist, label_columns
    )
    if only is not None:
        outcomes = outcomes.join(only, "rel_path", "semi")
    stored_columns = _build_stored_columns(options)
    metrics = plan_stats_aggregates(
        col("rel_path"), lit(options.prefix), *stored_columns.values()
    )
    report = Report.stored(
        "pack", outcomes, *metrics, _count_untraceable_backgrounds(options)
    )

    record_offset = first_shard * options.shard_size
    placements = assign_shards(
        number_rows_by_hash(report.accepted.drop("n_copies"), "number", ["rel_path"]),
        col("number") + record_offset,
        options.shard_size,
        options.prefix,
        SHARD_SUFFIX,
    )
    placements = count_shard_records(
        placements, options.shard_size, record_offset + report.n_accepted
    )
    sources = {"images": images.transform(options.choose)}
    if options.include_background:
        sources["backgrounds"] = tree.where(
            paths.may_be_remapped_path(options.background_remap)
        )
    plan_bytes, most_copies, n_untraceable = report.measures
    if only is not None and options.include_background:
        most_copies = None
    if isinstance(tree, TableTree) and not fits_broadcast(placements, plan_bytes):
        origin = None if n_untraceable else paths.invert_remap(options.background_remap)
        loader = partial(
            _load_copartitioned, **sources, origin=origin, most_copies=most_copies
        )
    else:
        loader = partial(
            load_examples, **sources, plan_bytes=plan_bytes, most_copies=most_copies
        )
    placements = placements.drop("number").withColumns(stored_columns)
    return ShardPlan(
        placements, loader, [report], partial(find_correctly_packed, **sources)
    )


def plan_stats_aggregates(*stored_columns: Column) -> tuple[Column, Column]:
    """Return aggregates over inspected images: estimated placement bytes and max copies per file.

    ``stored_columns`` are the variable-length values that each placement row will hold.
    """
    row_bytes = when(
        expr("outcome = 'ok'"),
        estimate_row_bytes(*stored_columns) + _PLACEMENT_ROW_BYTES,
    )
    return F.sum(row_bytes), F.max("n_copies")


def _count_untraceable_backgrounds(options: PackOptions) -> Column:
    """Return an aggregate counting accepted images whose background path does not map back to them."""
    background_path = paths.apply_remap(options.background_remap)
    round_trip_path = paths.invert_remap(options.background_remap, background_path)
    needs_background = (
        lit(options.include_background)
        & expr("outcome = 'ok'")
        & background_path.isNotNull()
    )
    return count_if(needs_background & ~equal_null(round_trip_path, "rel_path"))


def _build_stored_columns(options: PackOptions) -> dict[str, Column]:
    columns = {"source": col("rel_path")}
    if options.image_class is not None:
        columns["class_id"] = lit(options.image_class).cast("bigint")
    if options.extra_args:
        columns["constants"] = feat.build_constant_entries(options.extra_args)
    if options.include_background:
        columns["bg_filename"] = paths.apply_remap(options.background_remap)
        columns["background_class"] = lit(options.background_class)
    return columns


def load_examples(
    places: DataFrame,
    images: FileTree,
    backgrounds: FileTree | None = None,
    *,
    by_shard: bool = True,
    max_repeats: int = 1,
    prune: bool = False,
    plan_bytes: int | None = None,
    most_copies: int | None = None,
) -> DataFrame:
    """Load the planned images and build the ``features`` of each one's Example.

    ``places`` must have ``rel_path``, ``width``, ``height`` and ``class_id``, plus ``bg_filename``
    and ``background_class`` if ``backgrounds`` is given. An optional ``constants`` column holds
    extra feature entries. The result is in shard order unless ``by_shard`` is False. See
    :meth:`FileTree.fetch` for ``max_repeats`` and ``prune``.

    Image bytes read from a folder are never shuffled. Those read from a table are shuffled once if
    ``plan_bytes`` shows that the placements can be broadcast, and otherwise once more for the join.
    ``most_copies`` is the maximum number of rows per file in that table; if it is known and small,
    deduplication before the shuffle is skipped.
    """
    if by_shard and isinstance(images, TableTree):
        if plan_bytes is not None and fits_broadcast(places, plan_bytes):
            loaded = _load_in_scan(places, images, backgrounds, most_copies)
        else:
            loaded = _load_by_join(places, images, backgrounds, max_repeats, prune)
    else:
        arrange = partition_and_sort_by_shard if by_shard else None
        fetch_images = partial(
            images.fetch, arrange=arrange, max_repeats=max_repeats, prune=prune
        )
        if backgrounds is None:
            loaded = fetch_images(places)
        else:
            loaded = backgrounds.fetch(
                places, *_BACKGROUND_COLUMNS, fetch_images, prune=prune
            )
    return _build_example_features(loaded)


def _load_copartitioned(
    places: DataFrame,
    images: TableTree,
    backgrounds: TableTree | None = None,
    *,
    origin: Column | None,
    most_copies: int | None,
    prune: bool = False,
) -> DataFrame:
    """Like :func:`load_examples`, but shuffle images once for a :func:`plan_packing` plan of any size.

    ``origin`` maps a background path back to its image path, so both reach the same partition.
    Without it, backgrounds must first be joined to their placements.
    """
    image_files = (
        (images.narrow_to(places) if prune else images)
        .read()
        .select("rel_path", "content")
    )
    background_files = None
    if backgrounds is not None:
        background_paths = places.select("rel_path", "bg_filename").dropna()
        if origin is None:
            background_files = backgrounds.fetch(
                background_paths, *_BACKGROUND_COLUMNS
            ).drop("bg_filename")
        else:
            candidates = backgrounds.narrow_to(
                background_paths.selectExpr("bg_filename AS rel_path")
            ).read()
            rekeyed = candidates.select(
                origin.alias("rel_path"), col("content").alias("bg_content")
            )
            background_files = rekeyed.dropna(subset="rel_path")
    return _build_example_features(
        join_in_shard_order(
            places, image_files, background_files, _needs_deduplication(most_copies)
        )
    )


def _needs_deduplication(most_copies: int | None) -> bool:
    return most_copies is None or most_copies > _MAX_SHUFFLED_COPIES


def _build_example_features(loaded: DataFrame) -> DataFrame:
    missing_file_error = raise_error(
        concat("rel_path", lit(" vanished while the job was running"))
    )
    df = loaded.withColumn("content", coalesce("content", missing_file_error))
    df = examples.build_image_features(df, col("class_id"))
    if "constants" in loaded.columns:
        df = examples.with_features(df, col("constants"))
    if "bg_content" in loaded.columns:
        df = examples.attach_background(df, col("background_class"))
    return df.drop("constants", "background_class")


def _load_in_scan(
    places: DataFrame,
    images: TableTree,
    backgrounds: TableTree | None,
    most_copies: int | None,
) -> DataFrame:
    return merge_and_sort_by_shard(
        images.fetch_in_scan(places, "rel_path", "content"),
        backgrounds
        and backgrounds.fetch_in_scan(
            _select_background_placements(places), *_BACKGROUND_COLUMNS
        ),
        thin=_needs_deduplication(most_copies),
    )


def _load_by_join(
    places: DataFrame,
    images: TableTree,
    backgrounds: TableTree | None,
    max_repeats: int,
    prune: bool,
) -> DataFrame:
    def merge_backgrounds(df: DataFrame) -> DataFrame:
        merge = partial(merge_and_sort_by_shard, df)
        return backgrounds.fetch(
            _select_background_placements(places), *_BACKGROUND_COLUMNS, arrange=merge
        )

    arrange = partition_and_sort_by_shard if backgrounds is None else merge_backgrounds
    return images.fetch(places, arrange=arrange, max_repeats=max_repeats, prune=prune)


def _select_background_placements(places: DataFrame) -> DataFrame:
    return places.select("shard", "shard_id", "pos", "bg_filename").dropna()


def find_correctly_packed(
    places: DataFrame,
    shards: FileTree,
    images: FileTree,
    backgrounds: FileTree | None = None,
    max_repeats: int = 1,
) -> DataFrame:
    """Return the placements whose stored features exactly match the output of :func:`load_examples`.

    On both sides, image bytes are replaced with digests at read time to avoid shuffling them.
    """

    def build_digest_tree(tree: FileTree, path_column: str) -> TableTree:
        files = tree.narrow_to(
            candidates.select(col(path_column).alias("rel_path"))
        ).read()
        digests = files.select("rel_path", feat.digest(col("content")).alias("content"))
        return TableTree(materialize(digests))

    candidates = places.join(
        shards.rows.select(col("rel_path").alias("shard")), "shard", "semi"
    )
    digest_trees = build_digest_tree(
        images, "rel_path"
    ), backgrounds and build_digest_tree(backgrounds, "bg_filename")
    planned = load_examples(
        candidates, *digest_trees, by_shard=False, max_repeats=max_repeats
    )
    existing = read_examples(shards).withColumn(
        "features", feat.replace_with_digests(feat.IMAGE_DATA_FEATURES)
    )
    expected = planned.select("shard", "pos", feat.fingerprint().alias("fingerprint"))
    actual = frames_to_placements(existing, feat.fingerprint().alias("fingerprint"))
    return actual.join(expected.hint("merge"), expected.columns, "semi")
