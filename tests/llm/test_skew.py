"""Test that a salted join matches a regular join and spreads hot keys across partitions."""

import pytest
from pyspark.sql.functions import spark_partition_id

from shardwright.llm.skew import skew_join
from shardwright.session import session_defaults


@pytest.mark.parametrize(
    "content", ["id", "if(id % 3 = 0, 0, id)"], ids=["distinct", "identical"]
)
def test_hot_key_is_split_across_partitions(spark, separate_tasks, content):
    skewed_df = spark.range(30_000).selectExpr(
        f"{content} AS content", "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS value")

    joined_df = skew_join(skewed_df, lookup_df, "key", how="left")

    assert sorted(joined_df.collect()) == sorted(
        skewed_df.join(lookup_df, "key", "left").collect()
    )
    with session_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        key_partitions = joined_df.select("key", spark_partition_id()).collect()
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) > 1
