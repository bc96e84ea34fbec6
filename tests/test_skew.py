"""Row numbering and joins stay correct and keep partitions balanced under key skew."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, lit, row_number, spark_partition_id

from shardwright.operators import joins, numbering
from tests.model import assert_rows, group

N_ROWS = 30_000


@pytest.fixture
def skewed(spark, separate_tasks):
    """Half of the rows have key 0, a sixth have a null key, and the rest have low-frequency keys."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 != 0 THEN id % 1001 END AS key"
    return spark.range(N_ROWS).selectExpr("id", key_expr)


def largest_partition_fraction(df):
    sizes = [count for _, count in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("within", [[], ["key"]])
def test_number_rows_matches_row_number_window(skewed, within):
    df = skewed.withColumn("everything", col("id") < 0)
    numbered_df = numbering.number_rows(df, "number", ["id"], within)

    window = Window.partitionBy("everything", *within).orderBy("id")
    expected = df.select("id", row_number().over(window) - 1).collect()
    assert_rows(numbered_df.select("id", "number"), expected)
    assert largest_partition_fraction(numbered_df) < 0.4


@pytest.mark.parametrize("within", [[], ["key"]])
def test_hash_numbering_is_contiguous_and_deterministic(skewed, within, monkeypatch):
    numbered_df = numbering.number_rows_by_hash(skewed, "number", ["id"], within)

    rows = numbered_df.collect()
    for group_rows in group(rows, lambda row: row.key if within else None).values():
        assert sorted(row.number for row in group_rows) == list(range(len(group_rows)))
    assert largest_partition_fraction(numbered_df) < 0.4
    monkeypatch.setattr(numbering, "task_count", lambda _: 100)
    assert_rows(
        numbering.number_rows_by_hash(skewed.repartition(7), "number", ["id"], within),
        rows,
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_regular_join(spark, skewed, how):
    lookup_df = spark.range(1000).selectExpr("int(id div 2) AS key", "id AS value")

    assert_rows(
        joins.salted_join(skewed, lookup_df, ["key"], how),
        skewed.join(lookup_df, "key", how).collect(),
    )


def test_lookup_too_large_to_broadcast_uses_salted_join(
    spark, skewed, monkeypatch, capsys
):
    lookup_df = spark.range(1000).selectExpr("id AS key", "id AS value")
    joins.lookup_join(skewed, lookup_df, ["key"]).explain()
    assert "SortMergeJoin" not in capsys.readouterr().out

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    joined_df = joins.lookup_join(skewed, lookup_df, ["key"])
    joined_df.explain()
    assert "SortMergeJoin" in capsys.readouterr().out
    assert largest_partition_fraction(joined_df) < 0.4


def test_salting_spreads_duplicate_rows_and_is_order_independent(spark, separate_tasks):
    df = spark.range(30_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS value")

    joined_rows = (
        joins.salted_join(df, lookup_df, ["key"])
        .select("*", spark_partition_id())
        .collect()
    )

    assert sorted(row[:2] for row in joined_rows) == sorted(
        df.join(lookup_df, "key", "left").collect()
    )
    assert len({partition_id for key, _, partition_id in joined_rows if key == 0}) > 1
    original_salts, retry_salts = (
        sorted(input_df.select("key", joins.row_salt(input_df, lit(4))).collect())
        for input_df in (df, df.sortWithinPartitions(desc("key")))
    )
    assert original_salts == retry_salts
