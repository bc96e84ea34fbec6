"""Job input sources: file trees backed by a folder or by a table.

Jobs plan their output on narrow metadata rows and load file content last. For folder sources,
the task that writes an output file also reads its inputs, so image bytes are never shuffled.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    expr,
    isnotnull,
    lit,
    raise_error,
    startswith,
    struct,
    when,
)

from shardwright.functions.class_filters import matches_class_filter, parse_class_filter
from shardwright.functions.paths import (
    parse_class_id,
    is_class_folder,
    get_top_level_folder,
)
from shardwright.operators.joins import (
    fits_broadcast,
    lookup_join,
    bloom_prefilter,
    salted_join,
)
from shardwright.scratch import materialize, read_parquet
from shardwright.session import apply_wide_row_settings, task_count
from shardwright.sources.listing import FolderPredicate, list_files
from shardwright.storage import Folder, Location, MultiRootFolder
from shardwright.tasks import make_io_starmap, map_steps, row_step

INVENTORY_SCHEMA = "rel_path string, modified_at timestamp_ntz, size_bytes bigint"
LISTING_SCHEMA = (
    "rel_path string, folder string, modified_at timestamp_ntz, size_bytes bigint"
)
FILE_TABLE_SCHEMA = f"{LISTING_SCHEMA}, content binary"

Step = Callable[[DataFrame], DataFrame]

_HEADER_READ_BYTES = 1 << 15


@dataclass(frozen=True)
class FileTree(ABC):
    """A set of files keyed by ``rel_path``. Other columns of ``rows`` are passed through."""

    rows: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    def transform(self, step: Step) -> FileTree:
        """Filter or annotate the files by path, before any content is read."""
        return replace(self, rows=step(self.rows))

    def where(self, condition: Column | str) -> FileTree:
        return replace(self, rows=self.rows.where(condition))

    def names(self, *columns: str) -> DataFrame:
        """Return one row per file with ``rel_path`` and ``columns``, without reading content."""
        return self.once(self.rows.select("rel_path", *columns))

    @abstractmethod
    def read(self, suffices: Callable[[bytes], object] | None = None) -> DataFrame:
        """Return the files with their ``content`` (null if unreadable). May contain duplicates.

        Callers that only need headers can pass ``suffices``, a predicate that checks whether a
        file's leading bytes contain its full header. If so, folder sources skip the remainder.
        """

    @abstractmethod
    def once(self, results_df: DataFrame, *keys: str) -> DataFrame:
        """Deduplicate per-file results that come from duplicate input files.

        This is cheaper than deduplicating the input, because results are smaller than files.
        If no ``keys`` are given, all columns are compared.
        """

    def once_with_count(self, results_df: DataFrame) -> DataFrame:
        """Like :meth:`once` on all columns, adding each row's occurrence count as ``n_copies``."""
        return results_df.withColumn("n_copies", expr("1L"))

    @abstractmethod
    def narrow_to(self, target_df: DataFrame) -> FileTree:
        """Prefilter to files whose ``rel_path`` is in ``target_df``. May keep false positives."""

    def restrict_to(self, target_df: DataFrame) -> FileTree:
        """Filter to exactly the files whose ``rel_path`` is in ``target_df``."""
        return self.narrow_to(target_df)

    @abstractmethod
    def fetch(
        self,
        rows: DataFrame,
        path_col: str = "rel_path",
        output_col: str = "content",
        arrange: Step | None = None,
        max_repeats: int | None = None,
        prune: bool = True,
    ) -> DataFrame:
        """Add the content of the file in ``path_col`` as ``output_col``, or null if it is missing.

        ``arrange`` partitions and sorts the result as the caller requires. Where possible, it runs
        before content is loaded. ``max_repeats`` is an upper bound, if known, on the number of rows
        per path. ``prune`` filters out unreferenced files during a table scan; callers that
        reference nearly every file can disable it to skip that step.
        """


@dataclass(frozen=True)
class TableTree(FileTree):
    """Files stored in a table with a ``content`` column. Rows sharing a path are duplicates."""

    has_copies: bool = True

    def __post_init__(self):
        apply_wide_row_settings(self.spark)

    def read(self, suffices=None) -> DataFrame:
        return self.rows

    def once(self, results_df: DataFrame, *keys: str) -> DataFrame:
        if not self.has_copies:
            return results_df
        if not keys:
            return results_df.distinct()
        # A window streams the binary content, whereas an aggregate would copy it into a buffer.
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
        return results_df.withColumn("_nth", row_number).where("_nth = 1").drop("_nth")

    def once_with_count(self, results_df: DataFrame) -> DataFrame:
        if not self.has_copies:
            return super().once_with_count(results_df)
        return results_df.groupBy(*results_df.columns).agg(count("*").alias("n_copies"))

    def narrow_to(self, target_df: DataFrame) -> FileTree:
        return replace(self, rows=bloom_prefilter(self.rows, target_df, ["rel_path"]))

    def restrict_to(self, target_df: DataFrame) -> FileTree:
        paths_df = target_df.select("rel_path")
        if fits_broadcast(paths_df):
            return replace(
                self, rows=self.rows.join(broadcast(paths_df), "rel_path", "semi")
            )
        candidates_df = self.once(self.narrow_to(paths_df).rows, "rel_path")
        return TableTree(
            candidates_df.join(paths_df.hint("merge"), "rel_path", "semi"),
            has_copies=False,
        )

    def fetch(
        self,
        rows,
        path_col="rel_path",
        output_col="content",
        arrange=None,
        max_repeats=None,
        prune=True,
    ):
        content_df = self._contents(path_col, output_col)
        if prune:
            content_df = bloom_prefilter(content_df, rows, [path_col])
        return join_bytes(
            rows, self.once(content_df, path_col), [path_col], arrange, max_repeats
        )

    def fetch_in_scan(
        self, rows: DataFrame, path_col: str, output_col: str
    ) -> DataFrame:
        """Like :meth:`fetch`, but broadcast ``rows`` to avoid shuffling file content.

        The caller must have checked that ``rows`` fits in a broadcast. This is an inner join: each
        row is returned once per copy of its file, and dropped if the file is missing.
        """
        return self._contents(path_col, output_col).join(broadcast(rows), path_col)

    def _contents(self, path_col: str, output_col: str) -> DataFrame:
        return self.rows.select(
            col("rel_path").alias(path_col), col("content").alias(output_col)
        )


@dataclass(frozen=True)
class FolderTree(FileTree):
    """Files under ``root``, each listed once in ``rows`` with its ``size_bytes``."""

    root: Folder | MultiRootFolder

    def read(self, suffices=None) -> DataFrame:
        return read_files(
            repartition_evenly(self.rows), self.root, "rel_path", "content", suffices
        )

    def once(self, results_df: DataFrame, *keys: str) -> DataFrame:
        return results_df

    def narrow_to(self, target_df: DataFrame) -> FileTree:
        paths_df = target_df.select("rel_path").distinct()
        return replace(
            self, rows=lookup_join(self.rows, paths_df, ["rel_path"], "semi")
        )

    def fetch(
        self,
        rows,
        path_col="rel_path",
        output_col="content",
        arrange=None,
        max_repeats=None,
        prune=True,
    ):
        return read_files(
            (arrange or repartition_evenly)(rows), self.root, path_col, output_col
        )


Source = Location | DataFrame | FileTree


def repartition_evenly(rows: DataFrame) -> DataFrame:
    """Repartition narrow rows evenly across all tasks before file content is loaded."""
    return rows.repartition(task_count(rows.sparkSession))


def join_bytes(
    rows: DataFrame,
    content_df: DataFrame,
    join_keys: Sequence[str],
    arrange: Step | None,
    max_repeats: int | None,
) -> DataFrame:
    """Left-join file content from a table onto narrow rows, then apply ``arrange``.

    Without ``arrange``, the join's partition count is pinned to the task count. Otherwise AQE
    would coalesce partitions by size, unaware that each row is about to be written as a file.
    """
    if arrange is None:
        rows = rows.repartition(task_count(rows.sparkSession), *join_keys)
    joined_df = salted_join(rows, content_df, join_keys, "left", max_repeats)
    return arrange(joined_df) if arrange else joined_df


def read_files(
    rows: DataFrame,
    root: Location | MultiRootFolder,
    path_col: str,
    output_col: str,
    suffices: Callable[[bytes], object] | None = None,
) -> DataFrame:
    """Read each row's file under ``root`` into ``output_col``, without a shuffle."""
    folder = root if isinstance(root, MultiRootFolder) else Folder(root)

    def read_content(rel_path: str | None):
        content = folder.read(
            rel_path or "", length=_HEADER_READ_BYTES if suffices else None
        )
        if (
            suffices
            and len(content or b"") == _HEADER_READ_BYTES
            and not suffices(content)
        ):
            content = folder.read(rel_path)
        yield (content,)

    io_starmap = make_io_starmap(rows.sparkSession, folder)
    return map_steps(
        rows,
        row_step(
            read_content, [path_col], f"{output_col} binary", call_each=io_starmap
        ),
    )


def scan_files(
    spark: SparkSession, root: Location, enters: FolderPredicate | None = None
) -> FolderTree:
    """Recursively list a folder or bucket URI, including hidden and empty files.

    Folders rejected by the ``enters`` predicate are skipped.
    """
    folder = Folder(root)
    if not folder.exists():
        raise FileNotFoundError(f"{folder} is not a folder")
    return FolderTree(list_files(spark, folder, enters), folder)


def scan_inventory(
    spark: SparkSession, root: Location, inventory: Location
) -> FolderTree:
    """Build the tree under ``root`` from a Parquet table with :data:`INVENTORY_SCHEMA`.

    Storage is not listed, so many jobs can share one listing. ``modified_at`` is optional. If a
    path has multiple rows, the latest is used.
    """
    inventory_df = read_parquet(spark, INVENTORY_SCHEMA, inventory)
    missing_field_error = raise_error(
        lit("every row of an inventory needs rel_path and size_bytes")
    )
    size = coalesce(when(isnotnull("rel_path"), col("size_bytes")), missing_field_error)
    latest = F.max(struct("modified_at", size.alias("size_bytes"))).alias("latest")
    latest_df = inventory_df.groupBy("rel_path").agg(latest)
    listing_df = latest_df.select(
        "rel_path", get_top_level_folder().alias("folder"), "latest.*"
    )
    return FolderTree(materialize(listing_df), Folder(root))


def scan_table(spark: SparkSession, table: Location) -> TableTree:
    """Read a Parquet table with :data:`FILE_TABLE_SCHEMA` as a file tree."""
    return TableTree(read_parquet(spark, FILE_TABLE_SCHEMA, table))


def open_tree(
    spark: SparkSession, source: Source, apart_from: Location | None = None
) -> FileTree:
    """Resolve a location, a DataFrame of files or an existing tree to a :class:`FileTree`.

    Jobs whose output could be mistaken for input pass the output folder as ``apart_from``. It is
    excluded if it is inside the source, and raises ``ValueError`` if it is the source itself.
    """
    if isinstance(source, DataFrame):
        return TableTree(source)
    tree = source if isinstance(source, FileTree) else scan_files(spark, source)
    if apart_from is None or not isinstance(tree, FolderTree):
        return tree
    root_uri = f"{tree.root.uri}/"
    output_uri = f"{Folder(apart_from).uri}/"
    if output_uri == root_uri:
        raise ValueError(f"this job cannot write into its own input folder {tree.root}")
    if output_uri.startswith(root_uri):
        return tree.where(
            ~startswith("rel_path", lit(output_uri.removeprefix(root_uri)))
        )
    return tree


def open_roots(
    spark: SparkSession, roots: Sequence[Location] | Mapping[str, Source]
) -> FileTree:
    """Union multiple sources into one tree, where ``rel_path`` holds each file's full path.

    If ``roots`` is a mapping, each key is used as the path prefix for its source.
    """
    sources = (
        roots
        if isinstance(roots, Mapping)
        else {str(Folder(root)): root for root in roots}
    )
    if not sources:
        raise ValueError("at least one root is required")
    trees = {
        name.rstrip("/"): open_tree(spark, source) for name, source in sources.items()
    }
    all_folder_trees = all(isinstance(tree, FolderTree) for tree in trees.values())

    def select_full_paths(name: str, tree: FileTree) -> DataFrame:
        full_path = concat(lit(f"{name}/"), "rel_path").alias("rel_path")
        return (
            tree.rows.select(full_path)
            if all_folder_trees
            else tree.read().select(full_path, "content")
        )

    files_df = reduce(DataFrame.union, map(select_full_paths, trees, trees.values()))
    if all_folder_trees:
        return FolderTree(
            files_df.distinct(),
            MultiRootFolder({name: t.root for name, t in trees.items()}),
        )
    return TableTree(files_df)


def scan_class_dirs(
    spark: SparkSession,
    source: Source,
    apart_from: Location | None = None,
    class_filter: str = "",
) -> FileTree:
    """Return the files directly inside class folders, adding each folder's ``class_id``.

    Only classes matching ``class_filter`` are included. If ``source`` is a location, other
    folders are not listed.
    """
    if isinstance(source, Location):
        folder_predicate = partial(is_class_folder, parse_class_filter(class_filter))
        source = scan_files(spark, source, folder_predicate)
    tree = open_tree(spark, source, apart_from)
    labeled_tree = tree.transform(
        lambda df: df.withColumn("class_id", parse_class_id())
    )
    return labeled_tree.where(
        isnotnull("class_id") & matches_class_filter(class_filter)
    )
