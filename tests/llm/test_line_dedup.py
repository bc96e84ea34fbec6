"""Test line deduplication against a brute-force comparison of all line positions."""

import random

import pytest
from pyspark.sql.functions import lit

from shardwright.llm.line_dedup import (
    find_repeated_runs,
    remove_repeated_runs,
    find_original_texts,
)
from tests.llm.corpus import DOCS_SCHEMA, make_docs_df, get_executed_plan


def brute_force(texts, min_lines, min_chars):
    """Extend a match from every pair of positions and remove the later run if it is long enough."""
    docs = [[line for line in text.split("\n") if line] for text in texts]
    results = []
    for doc_id, lines in enumerate(docs):
        removed, all_lines = set(), texts[doc_id].split("\n")
        line_numbers = [n for n, line in enumerate(all_lines) if line]
        for start in range(len(lines)):
            earlier_suffixes = [
                doc[n:] for doc in docs[:doc_id] for n in range(len(doc))
            ]
            for suffix in earlier_suffixes + [lines[n:] for n in range(start)]:
                run = []
                for current_line, earlier_line in zip(lines[start:], suffix):
                    if current_line != earlier_line:
                        break
                    run.append(current_line)
                if len(run) >= min_lines or sum(map(len, run)) >= min_chars:
                    removed |= set(
                        range(
                            line_numbers[start], line_numbers[start + len(run) - 1] + 1
                        )
                    )
        remaining_lines = [line for n, line in enumerate(all_lines) if n not in removed]
        results.append((doc_id, "\n".join(remaining_lines), len(removed)))
    return results


@pytest.mark.parametrize("min_lines, min_chars", [(1, 99), (3, 12), (4, 999)])
def test_runs_match_brute_force(spark, hot_keys, min_lines, min_chars):
    rng = random.Random(min_lines)
    lines = ["a", "b", "cc", "dddd", "é" * 6, "f" * 9, "g" * 12]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 14))) for _ in range(70)]
    actual = remove_repeated_runs(make_docs_df(spark, texts), min_lines, min_chars)
    assert sorted(actual.collect()) == brute_force(texts, min_lines, min_chars)


@pytest.mark.parametrize("min_lines, min_chars", [(1, 99), (3, 12), (4, 14)])
def test_runs_with_blank_lines_match_brute_force(spark, min_lines, min_chars):
    rng = random.Random(min_lines)
    lines = ["", "", "a", "cc", "é" * 6, "f" * 14, "g" * 15]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 14))) for _ in range(70)]
    actual = remove_repeated_runs(make_docs_df(spark, texts), min_lines, min_chars)
    assert sorted(actual.collect()) == brute_force(texts, min_lines, min_chars)


def test_removes_entire_repeated_run(spark):
    text = "\n".join(["a" * 54, "b" * 105, "c" * 543, "short", "end"])
    texts = [text, text, "\n".join(["own", "c" * 543, "short", "other", "end"])]
    actual = sorted(remove_repeated_runs(make_docs_df(spark, texts)).collect())
    assert actual == [(0, text, 0), (1, "", 5), (2, "own\nother\nend", 2)]


def test_handles_edge_case_rows_and_column_name_collisions(spark, written_plans):
    long_text = "\n".join(f"line {n}" for n in range(30_000))
    cases = [
        (1, "a\nb\nc", "a\nb\nc", 0),
        (1, "a\nb\nc", "a\nb\nc", 0),
        (2, "top\n\n a\r\n\nb\t\nc\n\nend", "top\n\n\nend", 4),
        (3, "a\nb\nx\nc", "a\nb\nx\nc", 0),
        (3, "a\nb\nc", "", 3),
        (None, "a\nb\nc\nz", "z", 3),
        (4, None, None, 0),
        (5, "", "", 0),
        (6, "\n\n\n\n\n\n\n", "\n\n\n\n\n\n\n", 0),
        (7, "echo\n" * 1000, "echo\n", 999),
        (8, long_text, long_text, 0),
        (9, f"new\n{long_text}", "new", 30_000),
    ]
    extra_cols = {
        name: lit(name) for name in ("row", "removed", "document", "n_removed_lines")
    }
    docs = spark.createDataFrame([case[:2] for case in cases], DOCS_SCHEMA).withColumns(
        extra_cols
    )
    result = remove_repeated_runs(docs)
    expected = [
        (key, text, "row", "removed", "document", n) for key, _, text, n in cases
    ]
    assert sorted(map(tuple, result.collect()), key=str) == sorted(expected, key=str)
    plans = " ".join([*written_plans, get_executed_plan(result)])
    assert not any(
        operator in plans for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_repeated_run_references_first_occurrence(spark):
    runs = find_repeated_runs(make_docs_df(spark, ["x\na\nb\nc", "a\nb\nc\ny"])).drop(
        "text_hash"
    )
    assert runs.collect() == [(1, 0, 2, 0, 1)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_runs(make_docs_df(spark, [])).collect() == []


def test_find_original_texts_returns_only_matching_source_texts(spark):
    originals = make_docs_df(spark, ["a\nb\nc", "a\nb", "a\n", None, "gone", "same"])
    docs = make_docs_df(spark, ["a\nc", "a\nother", "", None, None, "same"])

    actual = find_original_texts(
        docs.union(docs), originals.withColumn("cut_id", lit(0))
    )

    assert sorted(actual.collect()) == [(0, "a\nb\nc"), (5, "same")]
