"""Test the rollup-based trie against one built from every prefix. All chats are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import lit

from shardwright.llm import prefix_trie
from shardwright.llm.digests import sha256_by_key
from shardwright.llm.prefix_trie import build_prefix_trie
from shardwright.session import session_defaults
from tests.llm.conversations import TURNS_SCHEMA, group_sorted_turns, trie_nodes
from tests.llm.corpus import get_executed_plan
from tests.model import assert_rows

METRIC_COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_chars".split()
)


def assert_trie(trie, chats):
    end_nodes = sorted(trie.ends.collect())
    actual = [
        (
            *(node[name] for name in METRIC_COLUMNS),
            [key for key, end in end_nodes if end == node.node_id],
        )
        + (node.role, node.text)
        for node in trie.with_texts().collect()
    ]
    nodes = trie_nodes(chats).items()
    assert_rows(
        actual,
        [node + (prefix[-1] if prefix else (None, None)) for prefix, node in nodes],
    )


@pytest.mark.parametrize(
    ("block_turns", "per_task"), [(1, 1000), (3, 1000), (8, 1000), (3, 6)]
)
def test_trie_matches_brute_force_for_any_block_size(
    spark, monkeypatch, hot_keys, block_turns, per_task
):
    monkeypatch.setattr(prefix_trie, "TURNS_PER_TASK", per_task)
    rng = random.Random(18)
    choices = [
        ("user", "hi"),
        ("assistant", "hi"),
        ("assistant", "é😀!"),
        ("us", "erhi"),
    ]
    chats = [rng.choices(choices, k=70)]
    for _ in range(120):
        parent = rng.choice(chats)
        chats.append(
            parent[: rng.randint(0, len(parent))]
            + rng.choices(choices, k=rng.randrange(4))
        )
    keys = rng.sample(range(-100, 100), len(chats))
    rows = [
        (key, 3 * n, *turn)
        for key, chat in zip(keys, chats)
        for n, turn in enumerate(chat)
    ]
    rng.shuffle(rows)
    conv_ids_df = spark.createDataFrame([(key,) for key in keys * 2], "conv_id long")

    trie = build_prefix_trie(
        spark.createDataFrame(rows, TURNS_SCHEMA), conv_ids_df, block_turns
    )

    assert_trie(trie, dict.fromkeys(keys, []) | group_sorted_turns(rows))


def test_handles_edge_case_rows_and_column_name_collisions(spark, written_plans):
    long_text = "a" * 1_000_000
    rows = [
        (1, 4, "user", "b"),
        (1, 4, "user", long_text),
        (1, None, None, None),
        *[(2, 5, "user", long_text)] * 2,
        (2, 0, "", ""),
        (None, 0, "user", "lost"),
    ]
    turns = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        {"count": lit(""), "depth": lit(1)}
    )

    trie = build_prefix_trie(turns)

    assert_trie(trie, group_sorted_turns(rows))
    plans = " ".join([*written_plans, get_executed_plan(trie.nodes)])
    assert (
        "spark_grouping_id" in plans and "Python" not in plans and "Arrow" not in plans
    )


def test_typical_conversations_are_grouped_into_blocks_with_one_shuffle(
    spark, written_plans
):
    rows = [
        (key, n or None, "user", f"{key // 2} {n}")
        for key in range(5)
        for n in range(8 + key)
    ]

    trie = build_prefix_trie(spark.createDataFrame(rows, TURNS_SCHEMA))

    assert_trie(trie, group_sorted_turns(rows))
    (blocks_plan,) = [plan for plan in written_plans if "collect_list" in plan]
    assert blocks_plan.count(
        "hashpartitioning"
    ) == 1 and "rangepartitioning" not in str(written_plans)


@pytest.mark.parametrize("keys", [[], [4], [5, 3]])
def test_empty_turns_produce_at_most_a_root_node(spark, keys):
    conv_ids_df = spark.createDataFrame([(key,) for key in keys], "conv_id long")

    trie = build_prefix_trie(spark.createDataFrame([], TURNS_SCHEMA), conv_ids_df)

    assert_trie(trie, dict.fromkeys(keys, []))


def test_digest_spans_arrow_batches(spark):
    df = spark.range(300).selectExpr(
        "id % 3 AS key", "-id AS n", "string(nullif(id, 299)) AS x"
    )

    with session_defaults(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = dict(sha256_by_key(df, "key", "n", "x", ", ").collect())

    texts = {key: ", ".join(map(str, range(key, 299, 3)[::-1])) for key in range(3)}
    assert actual == {
        key: hashlib.sha256(text.encode()).hexdigest() for key, text in texts.items()
    }
