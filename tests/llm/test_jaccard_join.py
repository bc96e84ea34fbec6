"""Test that the Jaccard join matches a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import count_if, expr, lit

from shardwright.llm import verification
from shardwright.llm.components import connected_components
from shardwright.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    find_jaccard_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    DOCS_SCHEMA,
    edited,
    make_docs_df,
    random_text,
)


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}


def make_shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def find_similar_pairs(shingle_sets, threshold):
    return {
        (left_id, right_id): (len(a & b), len(a | b))
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if a & b and 100 * len(a & b) >= round(100 * threshold) * len(a | b)
    }


def brute_force(texts, width, threshold):
    shingle_sets = [make_shingles(text, width) for text in texts]
    components = reference_components(
        range(len(texts)), find_similar_pairs(shingle_sets, threshold)
    )
    return [
        (key, len(shingles), components[key])
        for key, shingles in enumerate(shingle_sets)
    ]


def make_near_duplicates(rng):
    """Generate chain- and star-shaped clusters of edited texts near the similarity threshold.

    Text lengths fall on both sides of the size band boundaries.
    """
    texts, footer = [], random_text(rng, 12)
    for size in (3, 8, 12, 18, 22, 30, 45, 66, 97, 145, 215):
        for _ in range(6):
            cluster = [random_text(rng, size)]
            for _ in range(7):
                cluster.append(
                    edited(rng, rng.choice(cluster), rng.randint(0, 2 + size // 25))
                )
            texts += [
                *cluster,
                f"{cluster[0]} {random_text(rng, size // 6)}",
                f"{cluster[0]} {footer}",
            ]
    template = random_text(rng, 80)
    texts += [edited(rng, template, rng.randint(0, 6)) for _ in range(300)]
    texts += EDGE_CASE_TEXTS * 2 + [texts[0].upper()]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("width, threshold, tile", [(4, 0.85, 1 << 18), (5, 0.8, 9000)])
def test_components_match_brute_force(
    spark, monkeypatch, hot_keys, width, threshold, tile
):
    monkeypatch.setattr(verification, "TILE_SHINGLES", tile)
    texts = make_near_duplicates(random.Random(width))
    actual = jaccard_components(make_docs_df(spark, texts), width, threshold)
    assert sorted(actual.collect()) == brute_force(texts, width, threshold)


def test_comparison_count_scales_linearly_for_sparse_cluster(spark, monkeypatch):
    rng = random.Random(25)
    original_tiles = verification._tiles
    comparison_counts = []
    template = random_text(rng, 200).split()

    def make_page(page_id):
        changed = rng.sample(range(200), 3)
        return " ".join(
            f"{page_id}.{n}" if n in changed else w for n, w in enumerate(template)
        )

    def tiles_spy(members, shapes, sets):
        pair_counts = members.groupBy("group").agg(
            count_if("probes") * count_if("holds")
        )
        comparison_counts[-1] += sum(count for _, count in pair_counts.collect())
        return original_tiles(members, shapes, sets)

    monkeypatch.setattr(verification, "_tiles", tiles_spy)
    for size in (8000, 2000):
        comparison_counts.append(0)
        texts = list(map(make_page, range(size)))
        actual = sorted(jaccard_components(make_docs_df(spark, texts)).collect())

    assert (
        comparison_counts[0] <= 5 * comparison_counts[1]
        and comparison_counts[0] < 8000**2 / 5
    )
    template_shingles = make_shingles(" ".join(template), 5)
    missing = [
        {hash(shingle) for shingle in template_shingles - make_shingles(text, 5)}
        for text in texts
    ]
    # Changed words are unique, so two pages share only the template shingles that both retain.
    min_overlap = 2 * 0.8 / 1.8 * len(template_shingles)
    edges = (
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(enumerate(missing), 2)
        if len(template_shingles) - len(a | b) >= min_overlap
    )
    assert {key: min_id for key, _, min_id in actual} == reference_components(
        range(2000), edges
    )


@pytest.fixture
def comparisons(monkeypatch):
    """Record the arguments of each pass that shuffles shingle sets into tiles for comparison."""
    calls, original_tiles = [], verification._tiles

    def tiles_spy(*args):
        calls.append(args)
        return original_tiles(*args)

    monkeypatch.setattr(verification, "_tiles", tiles_spy)
    return calls


def test_cluster_with_few_tiles_is_compared_in_one_pass(spark, comparisons):
    rng = random.Random(26)
    template = random_text(rng, 100)
    texts = [f"{template} ending{i}" for i in range(1000)]

    actual = jaccard_components(make_docs_df(spark, texts)).collect()

    assert [row.component_id for row in actual] == [0] * 1000
    ((_, shapes, _),) = comparisons
    assert shapes.agg(expr("max(rows * columns)")).first()[0] == 4


def test_two_versions_are_deduplicated_independently_in_one_pass(spark, comparisons):
    rng = random.Random(27)
    originals = [
        random_text(rng, size) for size in (3, 20, 45, 97, 215) for _ in range(12)
    ]
    pool = [edited(rng, text, n) for text in originals for n in (0, 0, 1, 1, 2)] + [
        None,
        "",
    ] * 9
    versions = [rng.sample(pool, 100) for _ in range(2)]
    ids = [-(2**63), *range(-49, 49), 2**63 - 1]
    docs, alt_docs = (
        spark.createDataFrame(list(zip(ids, texts)), DOCS_SCHEMA) for texts in versions
    )

    deduplicated = drop_near_duplicates(docs, also=alt_docs).collect()

    dups, alt_dups = (
        {n for n, _, min_id in brute_force(v, 5, 0.8) if n > min_id} for v in versions
    )
    assert dups - alt_dups and alt_dups - dups
    assert sorted(deduplicated) == [
        (ids[n], versions[0][n]) for n in range(100) if n not in dups | alt_dups
    ]
    assert len(comparisons) == 1


def test_finds_all_pairs_when_every_segment_is_a_hot_key(spark):
    rng = random.Random(10)
    texts = [
        " ".join(rng.sample("abcdefghijklmnopqrstuv", rng.randint(3, 14)))
        for _ in range(900)
    ]
    shingle_sets = [make_shingles(text, 1) for text in texts + texts[:9]]
    class_ids = [shingle_sets.index(shingles) for shingles in shingle_sets]
    edges = [
        (*pair, *sizes)
        for pair, sizes in find_similar_pairs(shingle_sets, 0.75).items()
    ]

    pairs, members = find_jaccard_pairs(make_docs_df(spark, texts + texts[:9]), 1, 0.75)

    assert len(edges) > 50
    assert sorted(pairs.collect()) == [
        edge for edge in edges if set(edge[:2]) <= set(class_ids)
    ]
    assert [row.class_id for row in sorted(members.collect())] == class_ids


def test_handles_edge_case_rows_and_column_name_collisions(spark, written_plans):
    rng = random.Random(11)
    long = random_text(rng, 120_000)
    short = random_text(rng, 30)
    retained = [
        (-5, long),
        (2, short),
        (2, short),
        (2, "other"),
        (None, short),
        (3, None),
        (4, None),
    ]
    rows = [*retained, (0, edited(rng, long, 50)), (7, short), (7, short), (8, "other")]
    docs = spark.createDataFrame(rows, DOCS_SCHEMA).withColumn(
        "component_id", lit("mine")
    )
    actual = drop_near_duplicates(docs).collect()
    expected = [(*row, "mine") for row in [*retained, rows[-1]]]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert not any(
        "Cartesian" in plan or "NestedLoop" in plan for plan in written_plans
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(make_docs_df(spark, [])).collect() == []


def test_connected_components_handles_long_paths_and_high_degree_nodes(spark, hot_keys):
    rng = random.Random(12)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((150, n) for n in range(100, 200)), (300, 300)]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)]
    edges_df = spark.createDataFrame([*edges, (1, None)], "a long, b long")
    expected = reference_components(range(500), edges)
    actual = connected_components(edges_df).collect()
    assert sorted(actual) == [
        (node, min_id) for node, min_id in expected.items() if node != min_id
    ]


def test_small_parent_table_is_joined_without_salting(spark, written_plans):
    path = random.Random(28).sample(range(40), 40)
    edges_df = spark.createDataFrame(list(zip(path, path[1:])), "a long, b long")
    assert sorted(connected_components(edges_df).collect()) == [
        (node, 0) for node in range(1, 40)
    ]
    assert not any("_salt" in plan for plan in written_plans)
