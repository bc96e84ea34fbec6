"""Test the predefined queries on the shared tables against reference SQL, libraries and labels."""

import hashlib
import re
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from shardwright.llm import queries
from tests.model import group


@pytest.fixture(scope="module")
def tables(data_dir):
    return data_dir / "sf0.01"


@pytest.fixture(scope="module")
def texts(tables) -> dict[int, str]:
    rows = pq.read_table(tables / "documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def library_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(str(queries.get_tokenizer_path(tokenizer_name)))
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    return zip(texts, (encoding.ids for encoding in encodings))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query, statement, table",
    [
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL, "embeddings"),
        (queries.jaccard_components, queries.JACCARD_COMPONENTS_SQL, "documents"),
    ],
    ids=["nearest_vectors", "jaccard_components"],
)
def test_query_matches_reference_sql(spark, tables, query, statement, table):
    conn = duckdb.connect()
    conn.read_parquet(str(tables / f"{table}.parquet")).create_view(table)
    assert sorted(query(spark, tables).collect()) == sorted(
        conn.sql(statement).fetchall()
    )


def test_token_store_matches_reference_tokenizer(spark, tables, texts, output):
    expected, start = [], 0
    for key, ids in library_ids(queries.WORD_TOKENIZER, texts):
        token_bytes = b"".join(token_id.to_bytes(4, "little") for token_id in [*ids, 1])
        expected.append((key, start, len(ids) + 1, zlib.crc32(token_bytes)))
        start += len(ids) + 1
    assert sorted(queries.token_store(spark, tables, output).collect()) == expected


def test_packed_sequences_match_reference_tokenizer_with_low_padding(
    spark, tables, texts
):
    rows = sorted(queries.packed_sequences(spark, tables).collect())
    pieces = group(rows, lambda row: row.doc_id)
    for key, ids in library_ids(queries.WORD_TOKENIZER, texts):
        token_bytes = b"".join(token_id.to_bytes(4, "little") for token_id in [*ids, 1])
        offset = 0
        for _, start, length, digest, doc_tokens, _, _ in pieces.pop(key):
            assert (start, doc_tokens) == (offset, len(ids) + 1)
            offset += length
            assert digest == zlib.crc32(token_bytes[4 * start : 4 * offset])
        assert offset == len(ids) + 1
    n_sequences = len({row.sequence_id for row in rows})
    assert not pieces and sum(row.length for row in rows) > 0.995 * 2048 * n_sequences


def test_bpe_digests_match_reference_tokenizer(spark, tables, texts):
    assert sorted(queries.bpe_round_trip(spark, tables).collect()) == [
        (key, len(ids), sha256(",".join(map(str, ids))), sha256(texts[key]))
        for key, ids in library_ids(queries.BYTE_TOKENIZER, texts)
    ]


def test_toxicity_is_accurate_on_held_out_labels(spark, data_dir):
    tables = data_dir / "sf0.1"
    scores = queries.toxicity_scores(spark, tables)
    rows = scores.join(queries.load_table(spark, tables, "labels"), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    outcomes = [(row.toxic, row.predicted) for row in rows if row.held_out]
    true_positives = outcomes.count((1, 1))
    # Recall is limited: about 6% of documents labelled toxic are junk with no abusive words left.
    assert true_positives >= 0.9 * (true_positives + outcomes.count((1, 0)))
    assert true_positives >= 0.98 * (true_positives + outcomes.count((0, 1)))


def test_contamination_flags_exactly_the_documents_containing_benchmark_items(
    spark, tables, texts
):
    items = pq.read_table(tables / "benchmark.parquet")["text"].to_pylist()
    actual = queries.benchmark_leaks(spark, tables).select("doc_id", "contaminated")
    expected = [
        (key, any(item in text for item in items)) for key, text in texts.items()
    ]
    assert sorted(actual.collect()) == expected


def test_license_scan_detects_all_license_notices(spark, tables, texts):
    license_phrases = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "General Public License",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    assert sorted(
        queries.license_scan(spark, tables).select("doc_id", "licenses").collect()
    ) == [
        (
            key,
            ",".join(
                name for name, phrase in license_phrases.items() if phrase in text
            ),
        )
        for key, text in texts.items()
    ]


def test_line_dedup_keeps_a_copy_of_every_line(spark, tables, texts):
    rows = queries.line_dedup(spark, tables).collect()
    before = "\n".join(texts.values())
    after = "\n".join(row.text for row in rows)
    assert len(rows) == len(texts) and len(after) < len(before)
    assert {"", *map(str.strip, after.split("\n"))} == {
        "",
        *map(str.strip, before.split("\n")),
    }


def test_unrelated_conversations_are_all_rendered(spark, tables):
    turns = pq.read_table(tables / "conversations.parquet")
    rows = queries.chat_transcripts(spark, tables).collect()
    assert sum(row.text.count("<|im_start|>") for row in rows) == len(turns)
