"""Deduplicate repeated runs of lines by winnowing, using only DataFrame functions.

A *window* is the shortest run that meets the removal threshold and starts at a given line, ends at
a given line, or spans given blank lines. The line with the smallest hash in a window is its
*fingerprint*. Identical windows select the same line, so every repeated run shares a fingerprint
with its original (Schleimer, Wilkerson and Aiken, 2003). Fingerprints are shuffled with the hash of
each window that selected them, about 1.4 hashes per line. Texts are shuffled only once, to remove
the lines. Positions that share a fingerprint are extended left and right over those windows and
compared with the earliest position that has the same extension. Together, the matches cover the
whole run: one window starts at its first line, and every line after that window ends another one.

Comparing with the earliest identical extension instead of every other position finds all runs and
keeps the cost linear, even for a line that appears in a third of all documents.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    array_join,
    array_prepend,
    array_repeat,
    array_size,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    inline,
    isnull,
    length,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shardwright.llm.skew import skew_join
from shardwright.operators.numbering import require_positive
from shardwright.scratch import materialize

_TRIM_CHARS = " \t\r"


def find_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_chars: int = 200
) -> DataFrame:
    """Return one row per window that duplicates an earlier one; see :func:`remove_repeated_runs`.

    The columns are ``doc_id``, ``text_hash``, the inclusive 0-based ``first_line`` and
    ``last_line``, and the first occurrence's ``original_doc_id`` and ``original_line``.
    """
    require_positive(min_lines=min_lines, min_chars=min_chars)
    positions = materialize(_winnow_fingerprints(docs, min_lines, min_chars))
    repeated = materialize(positions.groupBy("fingerprint").count().where("count > 1"))
    matched = skew_join(
        positions, repeated.select("fingerprint"), "fingerprint", repeated
    )

    location = struct(
        isnull("doc_id").alias("is_unnamed"), "doc_id", "text_hash", "first_line"
    )
    windows = materialize(
        matched.select("doc_id", "text_hash", inline("extensions")).select(
            "content", location.alias("place"), "last_line"
        )
    )
    originals = materialize(
        windows.groupBy("content")
        .agg(F.min("place").alias("original"), count("*").alias("count"))
        .where("count > 1")
    )
    key_counts = originals.select("content", "count")
    return (
        skew_join(windows, originals.drop("count"), "content", key_counts)
        .where(col("place") > col("original"))
        .select(
            "place.doc_id",
            "place.text_hash",
            "place.first_line",
            "last_line",
            col("original.doc_id").alias("original_doc_id"),
            col("original.first_line").alias("original_line"),
        )
    )


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_chars: int = 200
) -> DataFrame:
    """Remove from ``text`` every run of lines that occurred earlier, and add ``n_removed_lines``.

    A run qualifies if it has at least ``min_lines`` lines or ``min_chars`` characters. "Earlier"
    means in a document with a smaller ``doc_id`` or higher up in the same document, so one copy of
    every line is kept. Lines are compared by 64-bit hash after trimming spaces, tabs and carriage
    returns. Blank lines neither count toward a run nor break it; those inside are removed with it.

    Every row is returned. Null and empty texts are unchanged, and a fully duplicated text becomes
    blank. A null ``doc_id`` sorts last, different texts with the same ``doc_id`` are ordered by
    hash, and duplicate rows are treated as one document and get the same result. An existing
    ``n_removed_lines`` column is replaced; all other columns pass through. The cost is linear in
    text length, and empty input gives empty output.
    """
    removals = (
        find_repeated_runs(docs, min_lines, min_chars)
        .select(
            "doc_id",
            "text_hash",
            explode(sequence("first_line", "last_line")).alias("n"),
        )
        .groupBy(struct("doc_id", "text_hash").alias("document"))
        .agg(sort_array(collect_set("n")).alias("removed"))
    )
    join_key = struct("doc_id", xxhash64("text").alias("text_hash")).alias("document")
    keyed_docs = docs.select(join_key, struct("*").alias("row"))
    joined = keyed_docs.join(removals.hint("shuffle_hash"), "document", "left")

    text = col("row.text")
    removed = col("removed")
    deduped_text = when(removed.isNull(), text).otherwise(_remove_lines(text, removed))
    n_removed = coalesce(array_size(removed), lit(0)).cast("long")
    row = (
        col("row")
        .withField("text", deduped_text)
        .withField("n_removed_lines", n_removed)
    )
    return joined.select(row.alias("row")).select("row.*")


def find_original_texts(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` of the ``originals`` that a row of ``docs`` was derived from.

    A row matches if it has the same ``doc_id``, is not blank, and contains only lines found in the
    original. Null ids and texts never match, duplicate originals are preserved, and other columns
    are ignored.
    """
    line_hashes = transform(split("text", "\n"), lambda line: xxhash64(line))
    deduped = (
        docs.where(col("text").rlike(r"\S"))
        .select("doc_id", line_hashes)
        .toDF("cut_id", "cut_lines")
    )
    is_source = (col("doc_id") == col("cut_id")) & (
        size(array_except("cut_lines", line_hashes)) == 0
    )
    return originals.select("doc_id", "text").join(
        deduped.hint("shuffle_hash"), is_source, "semi"
    )


def _winnow_fingerprints(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return one row per fingerprint, with the windows that selected it in ``extensions``."""
    max_window = max(min_lines, 2)
    radius = max_window - 1

    def to_line_struct(line: Column, index: Column) -> Column:
        chars = length(line).cast("long")
        return struct(
            index.alias("n"), xxhash64(line).alias("hash"), chars.alias("chars")
        )

    def with_neighbours(lines: Column) -> Column:
        padding = array_repeat(lit(None), radius)
        padded = concat(padding, lines, padding)
        shifted = [F.slice(padded, n + 1, size(lines)) for n in range(2 * radius + 1)]
        return arrays_zip(*shifted)

    trimmed = transform(split("text", "\n"), lambda line: btrim(line, lit(_TRIM_CHARS)))
    lines = F.filter(transform(trimmed, to_line_struct), lambda line: line["chars"] > 0)
    context = explode(transform(array(lines), with_neighbours)[0]).alias("around")
    line_rows = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), "text"
    ).select("doc_id", "text_hash", context)

    def line_at(offset: int) -> Column:
        return col("around")[str(radius + offset)]

    def meets_threshold(run: list[Column]) -> Column:
        required_chars = 0 if len(run) >= min_lines else min_chars
        return sum((line["chars"] for line in run), lit(0)) >= required_chars

    def build_extension(left: int, right: int) -> Column:
        window = [line_at(offset) for offset in range(-left, right + 1)]
        is_window = meets_threshold(window)
        # Two lines form a window even if each meets the threshold on its own, because a duplicate
        # may have blank lines between them.
        if len(window) > 2:
            is_window &= ~(meets_threshold(window[:-1]) & meets_threshold(window[1:]))
        is_minimum = [line_at(0)["hash"] <= line["hash"] for line in window[:left]]
        is_minimum += [line_at(0)["hash"] < line["hash"] for line in window[left + 1 :]]
        extension = struct(
            xxhash64(*(line["hash"] for line in window)).alias("content"),
            window[0]["n"].alias("first_line"),
            window[-1]["n"].alias("last_line"),
        )
        return when(reduce(operator.and_, is_minimum, is_window), extension)

    extents = [
        (left, right)
        for left in range(max_window)
        for right in range(max_window - left)
    ]
    extensions = [build_extension(left, right) for left, right in extents]
    return line_rows.where(coalesce(*extensions).isNotNull()).select(
        "doc_id",
        "text_hash",
        line_at(0)["hash"].alias("fingerprint"),
        array_compact(array(*extensions)).alias("extensions"),
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at ``line_numbers``, which must be ascending, in linear time."""

    def get_remaining_lines(lines: Column) -> Column:
        starts = array_prepend(line_numbers, -1)
        ends = array_append(line_numbers, size(lines))
        return flatten(
            zip_with(starts, ends, lambda a, b: F.slice(lines, a + 2, b - a - 1))
        )

    return array_join(transform(array(split(text, "\n")), get_remaining_lines)[0], "\n")
