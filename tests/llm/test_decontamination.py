"""Tests that decontamination matches a brute-force comparison of every window with every item."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from shardwright.llm.decontamination import (
    HammingIndex,
    LeakOptions,
    decontaminate,
    find_leaks,
    flag_leaks,
    find_skipped_items,
)
from shardwright.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    DOCS_SCHEMA,
    edited,
    make_docs_df,
    random_text,
)

ITEMS_SCHEMA = "item_id long, text string"


def simhash(words):
    hashes = Words.between_spaces(pa.array([" ".join(words)])).hashes.tolist()
    return [
        2 * sum(value >> bit & 1 for value in hashes) > len(words) for bit in range(64)
    ]


def bag(words, shingle_size):
    weights = Counter()
    for start in range(len(words) - shingle_size + 1):
        shingle = tuple(words[start : start + shingle_size])
        weights[shingle] += len("".join(shingle).encode())
    return weights


def brute_force(texts, items, options):
    for doc_id, text in enumerate(texts):
        words = re.findall(r"\w+", text.lower())
        for item_id, item in enumerate(map(str.split, items)):
            shingle_size = min(options.shingle_words, len(item))
            item_bag, matches = bag(item, shingle_size), []
            for start in range(max(len(words) - len(item), 0) + 1):
                window = words[start : start + len(item)]
                window_bag = bag(window, shingle_size)
                similarity = (window_bag & item_bag).total() / max(
                    window_bag.total(), item_bag.total()
                )
                if similarity >= options.similarity:
                    distance = sum(
                        a != b for a, b in zip(simhash(window), simhash(item))
                    )
                    if options.radius is None or distance <= options.radius:
                        matches.append((start, len(window), distance, similarity))
            if matches:
                yield doc_id, item_id, *max(matches, key=lambda match: match[-1])


@pytest.mark.parametrize("radius, blocks", [(0, 2), (3, 4), (14, 5), (20, 8)])
def test_hamming_index_finds_all_fingerprints_within_radius(radius, blocks):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 300, np.uint64)
    groups = rng.integers(1, 3, 300)
    bit_flips = rng.permuted(
        np.arange(64) < rng.integers(0, radius + 3, (300, 1)), axis=1
    )
    queries = fingerprints ^ np.packbits(bit_flips).view(np.uint64)
    distances = np.bitwise_count(queries[:, None] ^ fingerprints)
    expected_pairs = np.argwhere((distances <= radius) & (groups == 2))
    actual = HammingIndex(fingerprints, groups, radius, blocks).near(queries, 2)
    assert list(actual) == [(a, b, distances[a, b]) for a, b in expected_pairs]


@pytest.mark.parametrize(
    "options",
    [
        LeakOptions(),
        LeakOptions(radius=None),
        LeakOptions(2, 0.5, 9, 4, index_bytes=700),
        LeakOptions(1, 0.5, None, index_bytes=700),
    ],
)
def test_leaks_match_brute_force(spark, options):
    rng = random.Random(8)
    items = [random_text(rng, n_words) for n_words in (1, 2, 4, 5, 14, 14, 30, 45, 60)]
    items.append(edited(rng, items[-1], 1))
    texts = [
        " ".join(
            [
                random_text(rng, n % 7),
                edited(rng, rng.choice(items), n % 5),
                random_text(rng, n % 3),
            ]
        )
        for n in range(120)
    ]
    texts += [" ".join(item.split()[n // 2 : -n]) for item in items for n in (12, 5, 1)]
    benchmark_df = spark.createDataFrame(list(enumerate(items)), ITEMS_SCHEMA)
    actual = sorted(
        find_leaks(make_docs_df(spark, texts), benchmark_df, options).collect()
    )
    assert actual == list(brute_force(texts, items, options))
    assert (
        set(range(0, 120, 5)) < {row.doc_id for row in actual} < set(range(len(texts)))
    )
    assert (len(texts) - 1, len(items) - 1) in {row[:2] for row in actual}


@pytest.mark.parametrize("options", [LeakOptions(), LeakOptions(radius=None)])
def test_finds_windows_just_above_similarity_threshold(spark, options):
    rng = random.Random(10)
    items = [random_text(rng, rng.randint(20, 59)) for _ in range(1000)]
    texts, expected = [], set()
    for item_id, item in enumerate(map(str.split, items)):
        n_replaced = (len(item) - 4) // 5
        window = item[:-n_replaced] + random_text(rng, n_replaced).split()
        texts.append(" ".join(window))
        window_bag = bag(window, 5)
        item_bag = bag(item, 5)
        if (window_bag & item_bag).total() / max(
            window_bag.total(), item_bag.total()
        ) >= 0.8:
            expected.add((item_id, item_id))
    benchmark_df = spark.createDataFrame(list(enumerate(items)), ITEMS_SCHEMA)
    leaks = find_leaks(make_docs_df(spark, texts), benchmark_df, options).collect()
    assert len(leaks) == len(expected)
    assert {leak[:2] for leak in leaks} == expected
    assert max(leak.distance for leak in leaks) > 14


def test_matches_short_items_and_reports_those_skipped_by_min_words(spark, caplog):
    question = "布基纳法索的首都是哪一座城市"
    items = ["capital of Burkina Faso", f"{question}？", "yes", "?!", None]
    benchmark_df = spark.createDataFrame(list(enumerate(items)), ITEMS_SCHEMA)
    texts = [
        "The capital of Burkina-Faso!",
        f"请问{question}呢",
        "Oh yes.",
        "capital of Faso, eyes",
    ]
    docs_df = make_docs_df(spark, texts)
    strict_options = LeakOptions(min_words=2)

    assert dict(row[:2] for row in find_leaks(docs_df, benchmark_df).collect()) == {
        0: 0,
        1: 1,
        2: 2,
    }
    assert sorted(
        row.doc_id
        for row in find_leaks(docs_df, benchmark_df, strict_options).collect()
    ) == [0, 1]
    assert "3 benchmark items are too short" in caplog.text
    assert dict(
        find_skipped_items(benchmark_df, strict_options).drop("text").collect()
    ) == {2: 1, 3: 0, 4: 0}


@pytest.mark.parametrize("is_large", [False, True])
def test_handles_edge_cases_and_column_name_collisions(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(9)
    item = random_text(rng, 20)
    first_half = " ".join(item.split()[:10])
    second_half = " ".join(item.split()[10:])
    clean_rows = list(enumerate([*EDGE_CASE_TEXTS, first_half, second_half]))
    clean_rows += [
        (None, "a clean text without an id"),
        (50, "a clean text under a leaking id"),
    ]
    contaminated_rows = [
        (50, "«" + item.upper().replace(" ", ",\n") + "»"),
        (51, f"{random_text(rng, 400_000)} {item}"),
        (None, item),
        (52, "yes"),
    ]
    rows = clean_rows + clean_rows[:2] + contaminated_rows * 2
    docs_df = spark.createDataFrame(rows, DOCS_SCHEMA).withColumn(
        "item_id", lit("mine")
    )
    benchmark_df = spark.createDataFrame(
        [(None, item), (None, item), (1, None), (2, "yes")], ITEMS_SCHEMA
    )
    retained_rows = decontaminate(docs_df, benchmark_df).collect()
    assert Counter(map(tuple, retained_rows)) == Counter(
        (*row, "mine") for row in clean_rows + clean_rows[:2]
    )
    flagged_df = flag_leaks(
        docs_df.withColumns({"leaks": lit(1), "document": lit(2)}), benchmark_df
    )
    actual = Counter((*row[:-1], len(row.leaks)) for row in flagged_df.collect())
    assert actual == Counter(
        (*row, "mine", 2, int(row in contaminated_rows)) for row in rows
    )


def test_empty_inputs_return_no_leaks(spark):
    benchmark_df = spark.createDataFrame([(1, "a b c d e")], ITEMS_SCHEMA)
    assert find_leaks(make_docs_df(spark, []), benchmark_df).collect() == []
    assert (
        find_leaks(
            make_docs_df(spark, ["a b c d e"]), benchmark_df.where("false")
        ).collect()
        == []
    )
