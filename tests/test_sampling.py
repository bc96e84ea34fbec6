"""Sampling and interleaving follow the expected distributions. Fixed seeds prevent flakiness."""

from collections import Counter

import pytest
from pyspark.sql.functions import desc

from shardwright.operators import joins, sampling
from tests.model import assert_balanced, assert_interleaved, assert_rows, group

N_TRIALS = 4000


def replicate_for_trials(spark, members_sql: str):
    """Replicate rows, given as a SQL array of structs, across N_TRIALS independent trials."""
    return spark.range(N_TRIALS).selectExpr("id AS trial", f"inline({members_sql})")


@pytest.fixture
def rows(spark):
    """A DataFrame with classes of 1, 3, 50 and 2946 rows."""
    return spark.range(3000).selectExpr(
        "id", "int(id > 0) + int(id > 3) + int(id > 53) AS class_id"
    )


def collect_ordered_draws(df, seed=1):
    draws_df = sampling.balance_classes(df, ["id"], 50, seed)
    ordered_df = sampling.interleave_classes(draws_df, seed, quota=50)
    return ordered_df.select(*draws_df.columns, "seq").collect()


def test_draws_depend_on_seed_but_not_on_partitioning(rows, monkeypatch):
    draws = collect_ordered_draws(rows)

    ids_by_class = {0: [0], 1: range(1, 4), 2: range(4, 54), 3: range(54, 3000)}
    assert_balanced(draws, ids_by_class, 50, lambda row: row.id)
    assert_interleaved(draws)
    assert len(set(draws) & set(collect_ordered_draws(rows, seed=2))) < 10
    monkeypatch.setattr(sampling, "DRAWS_PER_TASK", 7)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert_rows(collect_ordered_draws(rows.orderBy(desc("id")).repartition(5)), draws)


def test_prefiltering_large_class_does_not_change_sample(rows):
    sample_df, full_df = (
        sampling.balance_classes(rows, ["id"], quota) for quota in (50, 3000)
    )

    assert_rows(sample_df, full_df.where("draw_idx < 50").collect())


def test_each_epoch_is_an_independent_uniform_permutation(spark):
    trials_df = replicate_for_trials(
        spark, "transform(array(0, 1, 2), n -> struct(n AS member, 0 AS class_id))"
    )
    draws_df = sampling.balance_classes(
        trials_df, ["member"], 4, within=["trial"]
    ).orderBy("draw_idx")

    trials = group(draws_df.collect(), lambda row: row.trial).values()
    counts = Counter(tuple(row.member for row in trial) for trial in trials)
    assert len(counts) == 6 * 3
    assert all(
        count == pytest.approx(N_TRIALS / 18, rel=0.25) for count in counts.values()
    )


def test_next_class_is_uniform_among_remaining_classes(spark):
    members_sql = "transform(array(0, 1, 2, 3), n -> struct(n div 3 AS class_id, n % 3 AS draw_idx))"
    ordered_df = sampling.interleave_classes(
        replicate_for_trials(spark, members_sql), within=["trial"]
    )

    # Class 1 has one draw and class 0 has three. A uniform shuffle would put the single draw in
    # each position with probability 1/4.
    position_counts = Counter(
        row.seq for row in ordered_df.where("class_id = 1").collect()
    )
    frequencies = [position_counts[seq] / N_TRIALS for seq in range(4)]
    assert frequencies == pytest.approx([1 / 2, 1 / 4, 1 / 8, 1 / 8], abs=0.025)


def test_quota_below_one_is_rejected(rows):
    with pytest.raises(ValueError, match="quota"):
        sampling.balance_classes(rows, ["id"], 0)
