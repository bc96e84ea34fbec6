"""Distributed listing of a folder tree or a bucket prefix.

Each task lists up to a limit and returns the remaining work as splits, which the next pass
redistributes. In a folder tree the splits are subfolders. A bucket has only sorted keys and no
folders, so its splits are key ranges, which lets many tasks paginate one flat prefix in parallel.

A job that needs only some folders can pass a predicate to prune the others from the listing.
"""

from __future__ import annotations

import logging
import math
import sys
import unicodedata
from collections import deque
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import accumulate
from os.path import commonprefix
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, isnull

from shardwright.functions.paths import get_top_level_folder
from shardwright.scratch import materialize_measured
from shardwright.session import task_count
from shardwright.storage import Entry, Folder
from shardwright.tasks import map_steps, row_step

# Limits per folder or key range. Work beyond them is redistributed across tasks in the next pass.
FOLDERS_PER_VISIT = 512
FILES_PER_VISIT = 50_000
PAGES_PER_VISIT = 50

# Takes a folder's path relative to the root and returns whether to descend into it.
FolderPredicate = Callable[[str], bool]

_MAX_SPLITS = 256
_MAX_UNICODE_CHAR = chr(sys.maxunicode)
_ENTRY_SCHEMA = (
    "rel_path string, is_folder boolean, size_bytes bigint, modified_micros bigint"
)
# A row with a null size represents the key range from ``rel_path`` (exclusive) to ``until`` (inclusive).
_OBJECT_SCHEMA = (
    "rel_path string, until string, size_bytes bigint, modified_micros bigint"
)

_log = logging.getLogger("shardwright")


def list_files(
    spark: SparkSession, root: Folder, enters: FolderPredicate | None = None
) -> DataFrame:
    """List files recursively as ``rel_path``, ``folder``, ``modified_at`` and ``size_bytes``.

    The listing is materialized, so all steps of a job see the same snapshot. A page or folder that
    cannot be fetched fails its task rather than silently truncating the listing.

    With ``enters``, a file is listed only if all of its ancestor folders match the predicate. In a
    bucket, skipping an excluded folder costs about one page regardless of its size.
    """
    if root.pager:
        visit = partial(_list_key_range, root, PAGES_PER_VISIT, enters=enters)
        files = _list_iteratively(spark, visit, _OBJECT_SCHEMA, "string(NULL) AS until")
    else:
        if root.is_object_store:
            _log.warning(
                "no pager for %s, so each of its folders is listed in one piece", root
            )
        visit = partial(
            _list_breadth_first, root, FOLDERS_PER_VISIT, FILES_PER_VISIT, enters=enters
        )
        files = _list_iteratively(spark, visit, _ENTRY_SCHEMA, "true AS is_folder")
    return files.select(
        "rel_path",
        get_top_level_folder().alias("folder"),
        to_utc_timestamp_ntz(col("modified_micros")).alias("modified_at"),
        "size_bytes",
    )


def to_utc_timestamp_ntz(epoch_micros: Column) -> Column:
    """Convert epoch microseconds to a UTC ``TIMESTAMP_NTZ``, regardless of the session time zone."""
    return expr("TIMESTAMP_NTZ '1970-01-01'") + epoch_micros * expr(
        "INTERVAL 1 MICROSECOND"
    )


def _list_iteratively(
    spark: SparkSession, visit: Callable, returns: str, everything: str
) -> DataFrame:
    """Apply ``visit`` to the root, then to each pending (null-size) entry until none remain."""
    pending = spark.range(1, numPartitions=1).selectExpr("'' AS rel_path", everything)
    step = row_step(visit, pending.columns, returns)
    is_pending = isnull("size_bytes")
    file_dfs = []
    while True:
        entries, num_pending = materialize_measured(
            map_steps(pending, step), count_if(is_pending)
        )
        file_dfs.append(entries.where(~is_pending))
        if not num_pending:
            return reduce(DataFrame.union, file_dfs)
        pending = entries.where(is_pending).repartition(
            min(task_count(spark), num_pending)
        )


def _list_breadth_first(
    root: Folder,
    max_folders: int,
    max_files: int,
    start: str,
    is_folder: bool,
    enters: FolderPredicate | None = None,
) -> Iterator[Entry]:
    """Yield files breadth-first up to the limits, then the remaining entries with null sizes.

    For a huge flat folder, one task streams the names and the stat calls are spread over all tasks.
    """
    if not is_folder:
        yield root.stat(start)
        return
    queue = deque([start])
    num_folders = 0
    num_files = 0
    while queue and num_folders < max_folders and num_files < max_files:
        num_folders += 1
        for entry in _list_entries(root, queue.popleft(), max_files):
            if entry.is_folder and enters and not enters(entry.rel_path):
                continue
            if entry.is_folder and len(queue) < max_folders:
                queue.append(entry.rel_path)
            else:
                num_files += 1
                yield entry
    yield from (Entry(rel_path, is_folder=True) for rel_path in queue)


def _list_entries(root: Folder, rel_path: str, max_stats: int) -> Iterator[Entry]:
    """List a folder. An inaccessible subfolder is reported as an unreadable file, not dropped."""
    try:
        yield from root.entries(rel_path, max_stats)
    except (FileNotFoundError, PermissionError):
        if not rel_path:
            raise
        yield Entry(rel_path, is_folder=False, size_bytes=0, modified_micros=0)


def _list_key_range(
    root: Folder,
    max_pages: int,
    after: str,
    until: str | None,
    enters: FolderPredicate | None = None,
) -> Iterator[tuple]:
    """Yield up to ``max_pages`` pages of objects in a key range, then subranges covering the rest."""
    for page_number, (page, cursor) in enumerate(
        _iter_pruned_pages(root, after, enters), start=1
    ):
        for entry in page:
            if until is not None and entry.rel_path > until:
                return
            if (
                not entry.is_folder
                and _find_excluded_ancestor(entry.rel_path, enters) is None
            ):
                yield entry.rel_path, None, entry.size_bytes, entry.modified_micros
        if until is not None and cursor >= until:
            return
        if page_number >= max_pages:
            split_points = _estimate_split_points(
                [entry.rel_path for entry in page], until
            )
            bounds = [
                cursor,
                *(point for point in split_points if point > cursor),
                until,
            ]
            yield from (
                (low, high, None, None) for low, high in zip(bounds, bounds[1:])
            )
            return


def _iter_pruned_pages(
    root: Folder, after: str, enters: FolderPredicate | None
) -> Iterator[tuple[list[Entry], str]]:
    """Yield each page and the key to resume after, skipping past any excluded folder it ends in."""
    pages = root.pages(after)
    while page := next(pages, None):
        cursor = page[-1].rel_path
        excluded = _find_excluded_ancestor(cursor, enters)
        if excluded is not None and cursor < (
            prefix_end := f"{excluded}/{_MAX_UNICODE_CHAR}"
        ):
            pages, cursor = root.pages(prefix_end), prefix_end
        yield page, cursor


def _find_excluded_ancestor(
    rel_path: str, enters: FolderPredicate | None
) -> str | None:
    """Return the outermost ancestor folder of ``rel_path`` that ``enters`` rejects, if any."""
    ancestors = accumulate(rel_path.split("/")[:-1], "{}/{}".format) if enters else ()
    return next((folder for folder in ancestors if not enters(folder)), None)


def _estimate_split_points(page_keys: list[str], until: str | None) -> list[str]:
    """Estimate split points for the key range between the end of a page and ``until``.

    Candidates come from incrementing each character of the page's common prefix, so ranges are
    narrow near the page and wider further from it. A bad estimate costs one empty request, and an
    oversized range is split again in the next pass.
    """
    last_key = page_keys[-1]
    alphabet = set(digits + ascii_letters).union(*page_keys)
    prefix_len = 0 if until is None else len(commonprefix([last_key, until]))
    candidates = (
        last_key[:i] + char
        for i in range(
            prefix_len,
            min(max(len(commonprefix(page_keys)), prefix_len + 1), len(last_key)),
        )
        for char in alphabet
        if char > last_key[i]
        and unicodedata.category(char) == unicodedata.category(last_key[i])
    )
    points = sorted(key for key in candidates if until is None or key < until)
    return points[:: math.ceil(len(points) / _MAX_SPLITS) or 1]
