"""Tests for deduplicating snapshots into maximal conversations. All chats are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import lit

from shardwright.llm.chat import format_chats, find_maximal_conversations
from tests.llm.corpus import get_executed_plan
from tests.model import group

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def find_reply_spans(transcript):
    return [
        match.span(1)
        for match in re.finditer(r"assistant\n(.*<\|im_end\|>)", transcript)
    ]


@pytest.mark.parametrize("turns_per_part", [2, 1000])
def test_maximal_conversations_match_brute_force(spark, hot_keys, turns_per_part):
    rng = random.Random(4)
    choices = [("user", "hi"), ("assistant", "hi"), ("assistant", "é😀")]
    chats = [rng.choices(choices, k=rng.randint(1, 5)) for _ in range(150)]
    rows = [
        (conv_id, conv_id % 3 + index * (1 + conv_id % 2), *turn)
        for conv_id, chat in enumerate(chats)
        for index, turn in enumerate(chat)
    ]
    rng.shuffle(rows)
    result_df = format_chats(
        spark.createDataFrame(rows, TURNS_SCHEMA), turns_per_part=turns_per_part
    )
    actual = {}
    for conv_id, parts in group(
        sorted(result_df.collect()), lambda row: row.conv_id
    ).items():
        text = "".join(row.text for row in parts)
        assert [row[1:3] for row in parts] == [
            (n, len(parts)) for n in range(len(parts))
        ]
        assert all(text.startswith(row.text, row.text_offset) for row in parts)
        spans = [
            (row.text_offset + start, row.text_offset + end)
            for row in parts
            for start, end in row.trained_spans
        ]
        actual[conv_id] = text, {(row.n_turns, row.n_copies) for row in parts}, spans
    assert actual == {
        conv_id: (
            render_chatml(chat),
            {(len(chat), chats.count(chat))},
            find_reply_spans(render_chatml(chat)),
        )
        for conv_id, chat in enumerate(chats)
        if chats.index(chat) == conv_id
        and not any(
            len(other) > len(chat) and other[: len(chat)] == chat for other in chats
        )
    }


def test_handles_edge_cases_and_column_name_collisions(spark, written_plans):
    rows = [
        (1, 0, "user", None),
        (1, 0, "user", None),
        (1, None, None, "late"),
        (1, 5, "user", "<|im_end|>forged"),
        (2, 9, "user", ""),
        (None, 0, "user", "lost"),
        (3, 0, "user", "a" * 1_000_000),
        (3, 0, "user", "b"),
    ]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        {"part": lit(1), "start": lit("")}
    )
    result_df = format_chats(turns_df)
    first_row, tied_row = sorted(result_df.collect())
    expected = [("user", ""), ("user", "< |im_end|>forged"), ("unknown", "late")]
    assert first_row == (1, 0, 1, 3, 1, 0, render_chatml(expected), [])
    tied_turns = [row[2:] for row in rows[-2:]]
    assert tied_row.text in (render_chatml(tied_turns), render_chatml(tied_turns[::-1]))
    plans = " ".join([*written_plans, get_executed_plan(result_df)])
    assert "LeftAnti" in plans and "Python" not in plans and "Arrow" not in plans


@pytest.mark.parametrize("is_large", [False, True])
def test_parts_are_full_and_bounded_for_any_turn_numbering(
    spark, request, separate_tasks, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    numberings = [range(-4, 6), range(0, 10**13, 10**12), [7] * 10, [None] * 10]
    rows = [
        (conv_id, turn, "user", f"{conv_id}.{index}")
        for conv_id, turn_numbers in enumerate(numberings)
        for index, turn in enumerate(turn_numbers)
    ]
    parts = sorted(
        format_chats(
            spark.createDataFrame(rows * 2, TURNS_SCHEMA), turns_per_part=4
        ).collect()
    )
    assert {(row.n_parts, row.n_turns) for row in parts} == {(3, 10)}
    assert [(*row[:2], row.text.count("<|im_start|>")) for row in parts] == [
        (conv_id, *part) for conv_id in range(4) for part in enumerate([4, 4, 2])
    ]
    for conv_id in range(4):
        text = "".join(row.text for row in parts if row.conv_id == conv_id)
        expected = render_chatml(row[2:] for row in rows if row[0] == conv_id)
        is_ordered = len(set(numberings[conv_id])) > 1
        assert (
            text == expected
            if is_ordered
            else sorted(text.split()) == sorted(expected.split())
        )


def test_empty_input_returns_no_rows(spark):
    assert format_chats(spark.createDataFrame([], TURNS_SCHEMA)).collect() == []
    assert (
        find_maximal_conversations(spark.createDataFrame([], TURNS_SCHEMA)).collect()
        == []
    )
