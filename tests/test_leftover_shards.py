"""Tests for detecting stale shards from a previous run, and for that check's query plan."""

from functools import reduce

import pytest
from pyspark.sql import DataFrame

from shardwright.plans.shard_plan import _require_no_stale_shards
from shardwright.sources.trees import FolderTree
from shardwright.storage import Folder

PLANNED_SHARDS = [
    "a/00000.tfrecord",
    "a/00000.tfrecord",
    "a/00001.tfrecord",
    "b/00000.tfrecord",
    None,
]


@pytest.fixture
def look_for_leftovers(spark, tmp_path):
    def make_df(values, column):
        return spark.createDataFrame([(value,) for value in values], f"{column} string")

    def check_stale_shards(planned, *listing_passes):
        listing_df = reduce(
            DataFrame.union, (make_df(paths, "rel_path") for paths in listing_passes)
        )
        _require_no_stale_shards(
            FolderTree(listing_df, Folder(tmp_path)), make_df(planned, "shard")
        )

    return check_stale_shards


def test_shard_plan_is_scanned_once_regardless_of_listing_passes(
    spark, look_for_leftovers, monkeypatch, capsys
):
    monkeypatch.setattr(type(spark.range(0)), "first", lambda df: df.explain())
    look_for_leftovers(
        PLANNED_SHARDS, ["a/00000.tfrecord"], ["a/00001.tfrecord"], ["notes.txt"]
    )

    query_plan = capsys.readouterr().out
    assert query_plan.count("Scan ExistingRDD[shard") == 1
    assert "Join" not in query_plan


@pytest.mark.parametrize("planned", [PLANNED_SHARDS, [None], []])
def test_planned_shards_and_unrelated_series_are_not_stale(look_for_leftovers, planned):
    look_for_leftovers(
        planned, ["a/00000.tfrecord"] * 2, ["c/00007.tfrecord", "a/x", "", None]
    )


def test_error_reports_first_stale_shard_in_planned_series(look_for_leftovers):
    listing_passes = ["a/00000.tfrecord", "a/00003.tfrecord", None], [
        "a/00002.tfrecord"
    ] * 2
    with pytest.raises(FileExistsError, match="a/00002.tfrecord"):
        look_for_leftovers(PLANNED_SHARDS, *listing_passes)
