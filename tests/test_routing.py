"""Routing files to partitions by path hash gives the same result as a regular join."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, xxhash64

from shardwright.operators import joins, routing
from shardwright.operators.numbering import assign_shards, number_rows_by_hash
from shardwright.plans.pack import PackOptions, images_to_tfrecords
from shardwright.scratch import materialize
from shardwright.session import task_count
from tests import samples
from tests.model import assert_rows, group
from tests.samples import read_tree


def planned(spark, n_files, shard_size):
    paths_df = spark.range(n_files).selectExpr("string(id) AS rel_path")
    return materialize(
        assign_shards(number_rows_by_hash(paths_df, "n", ["rel_path"]), "n", shard_size)
    )


def assert_partitioned_and_sorted(routed_df):
    """Assert that no shard spans partitions and each partition is sorted. Return the rows."""
    rows = routed_df.withColumn("task", spark_partition_id()).collect()
    assert len({(row.shard, row.task) for row in rows}) == len(
        {row.shard for row in rows}
    )
    assert rows == sorted(rows, key=lambda row: (row.task, row.shard_id, row.pos))
    return rows


@pytest.mark.parametrize(
    ("shard_size", "due", "thin"),
    [
        (1, "true", False),
        (7, "shard_id % 3 = 1", True),
        (150, "true", True),
        (9, "false", False),
    ],
)
def test_routing_equals_two_left_joins(spark, shard_size, due, thin):
    plan_df = planned(spark, 600, shard_size).where(due)
    duplicates_df = spark.range(2100).selectExpr(
        "id % 700 AS n", "string(id % 700) AS rel_path"
    )
    files_df = duplicates_df.where("n % 11 > 0").selectExpr("rel_path", "n AS own")
    companions_df = duplicates_df.where("n % 2 = 0").selectExpr(
        "rel_path", "-n AS other"
    )

    rows = assert_partitioned_and_sorted(
        routing.join_in_shard_order(plan_df, files_df, companions_df, thin)
    )

    expected_df = plan_df.join(files_df.distinct(), "rel_path", "left")
    expected_df = expected_df.join(companions_df.distinct(), "rel_path", "left")
    assert_rows([row[:-1] for row in rows], expected_df.collect())
    partition_sizes = map(len, group(rows, lambda row: row.task).values())
    assert (
        max(partition_sizes, default=0)
        <= 1.5 * len(rows) / task_count(spark) + shard_size
    )


def test_hash_collisions_can_span_partition_boundary(spark, monkeypatch):
    original_hash = xxhash64
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: original_hash(*columns).bitwiseAND(-(1 << 62))
    )
    monkeypatch.setattr(routing, "_CUTS_BYTES", 0)
    plan_df = planned(spark, 100, 7)
    files_df = plan_df.selectExpr("rel_path", "n AS m")

    rows = assert_partitioned_and_sorted(routing.join_in_shard_order(plan_df, files_df))

    assert sorted((row.n, row.m) for row in rows) == [(n, n) for n in range(100)]


@pytest.mark.parametrize("remap", ["_rgb:_empty_rgb", "a:b", "_rgb:", "no rule"])
def test_plan_too_large_to_broadcast_produces_identical_output(
    spark, tmp_path, monkeypatch, remap
):
    stems = "a b aa ab ba bb a_rgb a_empty_rgb b_rgb a_rgb/a_rgb a_empty_rgb/a_empty_rgb".split()
    files = {f"{stem}.jpg": samples.jpeg(scan=stem.encode()) for stem in stems}
    files |= {"b_empty_rgb.jpg": None, "broken_rgb.jpg": b"no picture"}
    files_df = spark.createDataFrame(samples.file_table(files))
    options = PackOptions(shard_size=2, include_background=True, background_remap=remap)

    images_to_tfrecords(spark, files_df, tmp_path / "broadcast", options)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    images_to_tfrecords(spark, files_df, tmp_path / "routed", options)

    assert read_tree(tmp_path / "routed") == read_tree(tmp_path / "broadcast") != {}
