"""Test queries against their equivalent SQL statements, executed in DuckDB."""

import duckdb
import pytest

from shardwright.queries import conversion, examples, manifests, merging, packing
from shardwright.queries.tables import SCHEMAS
from shardwright.reports import classes
from tests.model import assert_rows

SQL_BY_QUERY = {
    merging.class_inventory: merging.CLASS_INVENTORY_SQL,
    merging.filter_classes: merging.CLASS_FILTER_COVERAGE_SQL,
    merging.class_numbering_gaps: merging.NUMBERING_GAPS_SQL,
    conversion.conversion_backlog: conversion.CONVERSION_BACKLOG_SQL,
    examples.number_within_class: examples.CLASS_NUMBERS_SQL,
    packing.export_and_scan_tree: packing.EXPORTED_FILES_SQL,
    manifests.read_manifests: manifests.LISTED_SOURCES_SQL,
    manifests.trace_record_origins: manifests.RECORD_ORIGINS_SQL,
}


def assert_matches_sql(spark, tables_dir, query):
    conn = duckdb.connect()
    for name in SCHEMAS:
        conn.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)

    actual = query(spark, str(tables_dir))
    expected = conn.sql(SQL_BY_QUERY[query])

    assert actual.columns == expected.columns
    assert len(expected) > 0
    assert_rows(actual, expected.fetchall())


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_sql_on_shared_tables(spark, data_dir, query):
    assert_matches_sql(spark, data_dir / "sf0.01", query)


@pytest.mark.parametrize(
    "query", [merging.class_numbering_gaps, conversion.conversion_backlog]
)
def test_matches_sql_on_edge_case_tables(spark, awkward, query, monkeypatch):
    monkeypatch.setattr(classes, "BLOCK_NUMBERS", 4)
    assert_matches_sql(spark, awkward.path, query)
