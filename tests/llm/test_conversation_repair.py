"""Tests that repairs have minimum cost, computed whole or in parts. All chats are synthetic."""

import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shardwright.llm.conversation_repair import repair_conversations
from shardwright.llm.edit_lattice import (
    EditCosts,
    find_min_cost_repair,
    always_reaches_user_turn,
    get_boundary_state_pairs,
)
from tests.llm.conversations import (
    TURNS_SCHEMA,
    find_best_repair,
    group_sorted_turns,
    repair_report,
)
from tests.model import assert_rows

SHAPES = st.tuples(st.sampled_from("sua?"), st.sampled_from("..tbd"))
COSTS = st.builds(EditCosts, *(st.integers(min_cost, 4) for min_cost in (0, 0, 1, 0)))


def enumerate_repairs(shapes, costs):
    """Yield the cost and audit of every valid edit script with at most one insertion per gap."""
    gap_options = [(0, "", ""), (costs.insert, "I", "u"), (costs.insert, "I", "a")]
    choices = [gap_options]
    for initial, fault in shapes:
        penalty = costs.truncated * (fault == "t")
        keep_options = [
            (penalty, "K", initial),
            *((costs.rerole + penalty, "R", new_role) for new_role in "ua"),
        ]
        choices += [
            [(costs.delete, "D", ""), *keep_options * (fault in ".t")],
            gap_options,
        ]
    for script in product(*choices):
        edit_costs, edits, initials = zip(*script)
        if re.fullmatch("(s?(ua)+)?", "".join(initials)):
            yield sum(edit_costs), "".join(edits)


@settings(deadline=None, max_examples=150)
@given(st.lists(SHAPES, max_size=4), st.just(EditCosts()) | COSTS)
def test_search_matches_brute_force(shapes, costs):
    repair = find_min_cost_repair("".join(map("".join, shapes)), costs)

    assert repair[:2] == min(enumerate_repairs(shapes, costs))


def test_tie_breaking_matches_reference_for_long_conversations():
    rng = random.Random(16)
    for _ in range(1500):
        shapes = [
            rng.choice("uuaas?") + rng.choice("....tb")
            for _ in range(rng.randrange(40))
        ]
        texts = [
            {".": f"{n}.", "t": str(n), "b": ""}[shape[1]]
            for n, shape in enumerate(shapes)
        ]
        chat = [(0, shape[0], text) for shape, text in zip(shapes, texts)]
        assert (
            find_min_cost_repair("".join(shapes), EditCosts())[:2]
            == find_best_repair(chat)[:2]
        )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(SHAPES, min_size=1, max_size=5), min_size=2, max_size=4), COSTS
)
def test_pruning_boundary_states_preserves_optimal_repair(shapes_by_part, costs):
    parts = ["".join(map("".join, part_shapes)) for part_shapes in shapes_by_part]
    reaches_user_turn = always_reaches_user_turn(parts[0], costs)
    best_by_state = {0: (0, "")}

    for part_index, shapes in enumerate(parts):
        paths_by_state = {}
        for start, end in get_boundary_state_pairs(
            part_index == 0, part_index == len(parts) - 1, reaches_user_turn
        ):
            if start in best_by_state and (
                repair := find_min_cost_repair(shapes, costs, start, end)
            ):
                path = (
                    best_by_state[start][0] + repair.cost,
                    best_by_state[start][1] + repair.audit,
                )
                paths_by_state.setdefault(end, []).append(path)
        best_by_state = {end: min(paths) for end, paths in paths_by_state.items()}

    assert best_by_state[None] == find_min_cost_repair("".join(parts), costs)[:2]


def test_typical_first_part_prunes_middle_parts_to_four_state_pairs():
    assert always_reaches_user_turn(
        "s.u.a.", EditCosts()
    ) and not always_reaches_user_turn("ubs.ad", EditCosts())
    assert (
        len(get_boundary_state_pairs(is_first=False, is_last=False, is_under_way=True))
        == 4
    )


def assert_repaired(repaired, rows):
    chats = group_sorted_turns(rows)
    assert_rows(
        repaired.report(),
        [(conv_id, *repair_report(chat)) for conv_id, chat in chats.items()],
    )
    expected = [
        (conv_id, turn_number, *turn)
        for conv_id, chat in chats.items()
        for turn_number, turn in enumerate(find_best_repair(chat)[2])
    ]
    assert_rows(repaired.turns().select("conv_id", "turn", "role", "text"), expected)


@pytest.mark.parametrize("turns_per_part", [3, 1000])
def test_repairs_match_reference_at_any_part_size(spark, hot_keys, turns_per_part):
    rng = random.Random(17)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "User", "agent", "", None]
    texts = [
        None,
        " \n\v",
        "\xa0",
        "Why? \t",
        "cut",
        "É😀!",
        *(f"No. {n}." for n in range(20)),
    ]
    rows = [
        (
            conv_id,
            rng.choice([None, *range(-2, n_turns)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id, n_turns in enumerate(
            [400, *(rng.randrange(12) for _ in range(150))]
        )
        for _ in range(n_turns)
    ]

    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA)
    assert_repaired(repair_conversations(turns_df, turns_per_part=turns_per_part), rows)


def test_leading_blank_turns_can_span_multiple_parts(spark):
    blank_turns = [("user", "")] * 5
    valid_turns = [("user", "Hi."), ("assistant", "Hello.")]
    chats = [
        blank_turns,
        [*blank_turns, ("system", "Be brief."), *blank_turns, *valid_turns],
        [*valid_turns, *blank_turns],
    ]
    rows = [
        (conv_id, n, *turn)
        for conv_id, chat in enumerate(chats)
        for n, turn in enumerate(chat)
    ]

    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA)
    assert_repaired(repair_conversations(turns_df, turns_per_part=2), rows)


def test_handles_edge_cases_and_column_name_collisions(spark, written_plans):
    rows = [
        (1, 7, "user", "a" * 1_000_000 + "?"),
        (1, 7, "user", "a" * 1_000_000 + "?"),
        (1, None, "system", "Be brief"),
        (2, None, None, None),
        (3, -(2**63), "user", "Hi."),
        (3, 2**63 - 1, "user", "Hello."),
        (None, 0, "user", "lost"),
    ]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        {"part": lit(""), "cost": lit(1)}
    )

    repaired = repair_conversations(turns_df)

    assert sorted(repaired.report().collect()) == [
        (1, 0, 0, 1, 1, 1, 6, "KKDI"),
        (2, 0, 1, 0, 0, 0, 3, "D"),
        (3, None, 0, 0, 0, 1, 2, "KR"),
    ]
    assert sorted(repaired.turns().where("conv_id = 1").drop("text").collect()) == [
        (1, 0, "system", "K", None),
        (1, 1, "user", "K", 7),
        (1, 2, "assistant", "I", None),
    ]
    assert written_plans[-1].count("Exchange") == 1


def test_empty_input_returns_no_rows(spark):
    assert_repaired(repair_conversations(spark.createDataFrame([], TURNS_SCHEMA)), [])
