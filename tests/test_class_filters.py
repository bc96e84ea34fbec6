"""Tests for class filters supplied as a single string or as a DataFrame column."""

import pytest
from pyspark.sql.functions import explode, lit

from shardwright.functions.class_filters import (
    parse_class_filter_column,
    parse_class_filter,
)
from shardwright.operators.selection import join_classes_to_ranges, filter_classes
from tests import plain
from tests.model import assert_rows

CLASSES = [-(2**31), *range(-50, 61), 255, 256, 4095, 4096, 2**31 - 1]
EXPECTED_CLASSES_BY_FILTER = {
    "": CLASSES,
    "42": [42],
    "-42": [-42],
    "10-12": [10, 11, 12],
    "10-12,13": [10, 11, 12, 13],
    "10,12,14": [10, 12, 14],
    "32,50-52": [32, 50, 51, 52],
    "1,,2,": [1, 2],
    "1-3,2": [1, 2, 3],
    "+8,012,+1-+2": [1, 2, 8, 12],
    "12-10": CLASSES,
    "12-10,3": [3],
    "60-4095": [60, 255, 256, 4095],
    "256-2147483647,-2147483648": [-(2**31), 256, 4095, 4096, 2**31 - 1],
}
MALFORMED_FILTERS = [
    "--42",
    "1, 2",
    "-5--1",
    "-7-3",
    "1-2-3",
    "17-",
    "2147483648",
    "1-2147483648",
    "٣",
    "1\n",
    "1.0",
]


@pytest.fixture(scope="module")
def classes(spark):
    return spark.range(1).select(
        explode(lit(CLASSES).cast("array<bigint>")).alias("class_id")
    )


@pytest.mark.parametrize("text", EXPECTED_CLASSES_BY_FILTER)
def test_filter_selects_expected_classes(classes, text):
    assert (
        sorted(row.class_id for row in filter_classes(classes, text).collect())
        == EXPECTED_CLASSES_BY_FILTER[text]
    )
    assert (
        list(filter(plain.class_filter(text), CLASSES))
        == EXPECTED_CLASSES_BY_FILTER[text]
    )


@pytest.mark.parametrize("text", MALFORMED_FILTERS)
def test_rejects_malformed_filter(text):
    with pytest.raises(ValueError, match="malformed"):
        parse_class_filter(text)


def test_filter_column_parses_and_joins_to_expected_classes(spark, classes):
    filters_df = spark.range(1).select(
        explode(lit([*EXPECTED_CLASSES_BY_FILTER, *MALFORMED_FILTERS])).alias("text")
    )
    ranges_df = filters_df.withColumn("ranges", parse_class_filter_column("text"))

    assert [
        row.text for row in ranges_df.where("ranges IS NULL").collect()
    ] == MALFORMED_FILTERS
    expected = [
        (class_id, text)
        for text in EXPECTED_CLASSES_BY_FILTER
        for class_id in EXPECTED_CLASSES_BY_FILTER[text]
    ]
    assert_rows(join_classes_to_ranges(classes, ranges_df), expected)
