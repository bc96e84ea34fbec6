"""Tests that BPE encoding and decoding exactly match the tokenizers library."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from shardwright.llm import bpe
from shardwright.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    get_executed_plan,
    random_text,
)


@pytest.fixture(scope="module")
def ours():
    return bpe.ByteBpe(get_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(get_tokenizer_path(BYTE_TOKENIZER)))


def encode_with_library(library, texts):
    return [library.encode(text or "", add_special_tokens=False).ids for text in texts]


@settings(deadline=None, max_examples=200)
@given(texts=st.lists(st.text() | st.text(" \n\t'sa1.é\xa0"), min_size=1))
def test_encoding_matches_library_and_round_trips(ours, library, texts):
    ids = ours.encode(pa.array(texts))
    assert ids.to_pylist() == encode_with_library(library, texts)
    assert ours.decode(ids) == texts


def test_character_classes_match_library(ours, library):
    chars = [
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    probes = [f"{char}'s  {char}" for char in chars]
    texts = ["".join(probes[start : start + 64]) for start in range(0, len(probes), 64)]
    results = zip(
        texts,
        ours.encode(pa.array(texts)).to_pylist(),
        encode_with_library(library, texts),
    )
    assert [
        hex(ord(text[0])) for text, actual, expected in results if actual != expected
    ] == []


def test_handles_edge_cases_and_column_name_collisions(spark, ours, library):
    texts = [*EDGE_CASE_TEXTS, "word", random_text(random.Random(1), 400_000)]
    docs_df = make_docs_df(spark, texts).withColumns(
        {"IDS": lit(1), "a.b": lit(2), "_0": lit(3)}
    )
    result_df = bpe.decode_ids(bpe.encode_texts(docs_df, ours), ours)
    assert result_df.columns == ["doc_id", "text", "a.b", "_0", "ids", "decoded"]
    assert "Exchange" not in get_executed_plan(result_df)
    actual = sorted(result_df.collect())
    assert [row.ids for row in actual] == encode_with_library(library, texts)
    assert [(row.text, row.decoded) for row in actual] == [
        (text, text or "") for text in texts
    ]


def test_decoding_invalid_and_unknown_ids_matches_library(spark, ours, library):
    rng = random.Random(2)
    id_lists = [
        [rng.randrange(300) for _ in range(9)] + [50256, 99999] for _ in range(50)
    ]
    ids_df = spark.createDataFrame(
        [(x,) for x in [*id_lists, None, [None, -1]]], "ids array<int>"
    )
    assert [row.decoded for row in bpe.decode_ids(ids_df, ours).collect()] == [
        library.decode(ids, skip_special_tokens=False) for ids in [*id_lists, [], []]
    ]


def test_empty_input_returns_no_rows(spark, ours):
    assert bpe.round_trip_texts(make_docs_df(spark, []), ours).collect() == []
    assert (
        bpe.decode_ids(spark.createDataFrame([], "ids array<int>"), ours).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.ByteBpe(get_tokenizer_path(WORD_TOKENIZER))
