"""Row filters based on path or class."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import contains, expr, inline, lit

from shardwright.functions.class_filters import matches_class_filter
from shardwright.functions.paths import has_extension, replace_extension
from shardwright.operators.joins import lookup_join

_GRID_BITS = 4


def filter_extension(files: DataFrame, extensions: Sequence[str]) -> DataFrame:
    """Filter files by their last extension, ignoring ASCII case; ``""`` matches no extension."""
    return files.where(has_extension(extensions))


def matches_path_filter(include: Column | str, exclude: Column | str | None) -> Column:
    """Return whether ``rel_path`` contains ``include`` but not ``exclude``.

    Matching is literal and case-sensitive. Every path contains the empty string, so pass None to
    exclude nothing.
    """
    is_included = contains("rel_path", lit(include))
    return (
        is_included
        if exclude is None
        else is_included & ~contains("rel_path", lit(exclude))
    )


def filter_path(
    files: DataFrame, include: str = "", exclude: str | None = None
) -> DataFrame:
    """Keep the files that satisfy :func:`matches_path_filter`."""
    return files.where(matches_path_filter(include, exclude))


def with_output_path(files: DataFrame, extension: str = ".jpeg") -> DataFrame:
    """Add ``out_path``, the input path with its extension replaced."""
    return files.withColumn("out_path", replace_extension(extension))


def filter_classes(df: DataFrame, class_filter: str) -> DataFrame:
    """Keep the rows whose ``class_id`` matches a filter such as ``32,50-52``."""
    return df.where(matches_class_filter(class_filter))


def join_classes_to_ranges(classes: DataFrame, selections: DataFrame) -> DataFrame:
    """Join each selection to the rows of ``classes`` whose ``class_id`` is within its ``ranges``.

    This is a binned range join, which avoids a cross join. Both sides are mapped to grids with cell
    widths of 1, 16, 256 and so on. Each range uses the coarsest grid whose cells are no wider than
    the range, so it overlaps at most 17 cells and is compared only with the classes in those cells.
    """
    range_cells = (
        selections.select("*", inline("ranges"))
        .drop("ranges")
        .withColumn(
            "_bits", expr(f"int((length(hex(high - low + 1)) - 1) * {_GRID_BITS})")
        )
        .withColumn("_cell", expr("explode(sequence(low >> _bits, high >> _bits))"))
    )
    class_cells = classes.withColumn(
        "_bits", expr(f"explode(sequence(0, 32, {_GRID_BITS}))")
    )
    class_cells = class_cells.withColumn("_cell", expr("class_id >> _bits"))
    return (
        lookup_join(class_cells, range_cells, ["_bits", "_cell"], "inner")
        .where("class_id BETWEEN low AND high")
        .drop("_bits", "_cell", "low", "high")
        .distinct()
    )
