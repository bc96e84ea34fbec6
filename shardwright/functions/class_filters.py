"""Class filters such as ``32,50-52``: comma-separated class IDs and inclusive ranges.

A filter matches the IDs it lists, or every class if it lists none. Empty terms and reversed ranges
are ignored. Whitespace is not trimmed, all IDs must fit in 32 bits, and range bounds cannot be
negative. Ranges are never expanded into individual IDs, regardless of their size.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    coalesce,
    col,
    concat,
    forall,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    when,
)

_FILTER_TERM_PATTERN = r"([+-]?[0-9]+)|(\+?[0-9]+)-(\+?[0-9]+)"
_CLASS_ID_RANGE = range(-(2**31), 2**31)


def parse_class_filter(class_filter: str) -> list[tuple[int, int]]:
    """Parse a filter into inclusive ranges. Raises ``ValueError`` if it is malformed."""
    ranges = []
    for term in filter(None, class_filter.split(",")):
        match = re.fullmatch(_FILTER_TERM_PATTERN, term)
        bounds = [int(bound) for bound in match.groups() if bound] if match else []
        if not bounds or any(bound not in _CLASS_ID_RANGE for bound in bounds):
            raise ValueError(
                f"malformed group {term!r} in class filter {class_filter!r}"
            )
        ranges.append((bounds[0], bounds[-1]))
    return [(low, high) for low, high in ranges if low <= high]


def matches_class_filter(class_filter: str) -> Column:
    """Return whether a row's ``class_id`` matches the filter."""
    ranges = parse_class_filter(class_filter)
    class_id = col("class_id")
    if not ranges:
        return lit(True)
    is_listed = class_id.isin([low for low, high in ranges if low == high])
    in_ranges = [class_id.between(low, high) for low, high in ranges if low < high]
    return array_contains(array(is_listed, *in_ranges), True)


def parse_class_filter_column(class_filter: Column | str) -> Column:
    """Parse a column of filters into arrays of ``(low, high)`` ranges, or null if malformed."""

    def parse_term(term: Column) -> Column:
        single_id, low, high = (
            regexp_extract(term, rf"\A(?:{_FILTER_TERM_PATTERN})\z", i)
            for i in (1, 2, 3)
        )
        return _make_range_struct(
            concat(single_id, low).try_cast("int"),
            concat(single_id, high).try_cast("int"),
        )

    ranges = transform(
        array_remove(split(coalesce(class_filter, lit("")), ","), ""), parse_term
    )
    is_valid = forall(
        ranges, lambda bounds: bounds.low.isNotNull() & bounds.high.isNotNull()
    )
    non_empty_ranges = F.filter(ranges, lambda bounds: bounds.low <= bounds.high)
    full_range = array(
        _make_range_struct(lit(_CLASS_ID_RANGE[0]), lit(_CLASS_ID_RANGE[-1]))
    )
    return when(
        is_valid,
        when(size(non_empty_ranges) > 0, non_empty_ranges).otherwise(full_range),
    )


def _make_range_struct(low: Column, high: Column) -> Column:
    return struct(low.cast("bigint").alias("low"), high.cast("bigint").alias("high"))
