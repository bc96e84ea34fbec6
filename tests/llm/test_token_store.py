"""Test that the token store holds the reference token IDs in key order and supports key lookups."""

import random
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from shardwright.llm import perfect_hash, text_encoder, token_store
from shardwright.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, get_tokenizer_path
from shardwright.llm.text_encoder import TextEncoder
from shardwright.llm.token_store import TokenStore, write_token_store
from tests.llm.corpus import EDGE_CASE_TEXTS, DOCS_SCHEMA, make_docs_df, random_text


@pytest.fixture(scope="module")
def by_word():
    return TextEncoder(get_tokenizer_path(WORD_TOKENIZER), by_word=True)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(get_tokenizer_path(WORD_TOKENIZER)))


def read_token_ids(directory, dtype):
    content = b"".join(
        path.read_bytes() for path in sorted(directory.glob("tokens-*.bin"))
    )
    return np.frombuffer(content, dtype).tolist()


@pytest.mark.parametrize("keys", [1, 2, 3, 4, 7, 100, 50_000])
def test_hash_is_minimal_and_perfect(keys):
    hashes = np.random.default_rng(keys).integers(-(2**63), 2**63, keys)
    pilots = perfect_hash.find_pilots(hashes)[
        perfect_hash.compute_buckets(hashes, keys)
    ]
    assert sorted(perfect_hash.compute_slots(hashes, pilots, keys)) == list(range(keys))


@settings(deadline=None, max_examples=200)
@example(texts=EDGE_CASE_TEXTS[1:])
@example(texts=[f"a{chr(code)}{chr(code + 1)}b {chr(code)}" for code in range(0x600)])
@given(texts=st.lists(st.text() | st.text(" \n\t'sSΣa1.<é\xa0̸́"), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(by_word, library, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(text_encoder, "CACHED_WORDS", 20)
        ids, offsets = by_word.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_uppercase_letters_with_combining_marks_match_reference_tokenizer(
    by_word, library
):
    marks = regex.findall(r"\p{M}", "".join(map(chr, range(0x20000))))
    texts = [f"{letter}{mark}alil" for letter in ascii_uppercase for mark in marks]
    ids, offsets = by_word.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        TextEncoder(get_tokenizer_path(BYTE_TOKENIZER), by_word=True)


@pytest.mark.parametrize(
    "name, end_id", [(WORD_TOKENIZER, 1), (BYTE_TOKENIZER, 70_000)]
)
def test_round_trip_with_edge_case_rows(spark, output, separate_tasks, name, end_id):
    rng = random.Random(3)
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 50_000),
        *(random_text(rng, 30) for _ in range(200)),
    ]
    texts = dict(zip([-(2**63), 2**63 - 1, *rng.sample(range(-999, 999), 300)], texts))
    dup_key = list(texts)[20]
    rows = [
        *texts.items(),
        (dup_key, texts[dup_key]),
        (dup_key, "😀 larger"),
        (None, "lost"),
    ]
    docs = spark.createDataFrame(rows, DOCS_SCHEMA).withColumns(
        {"shard": lit(0), "part": lit("x")}
    )
    encoder = TextEncoder(get_tokenizer_path(name), by_word=name == WORD_TOKENIZER)
    write_token_store(
        docs, output, encoder, end_id, shard_tokens=1000, keys_per_index=16
    )

    expected, all_ids = [], []
    for key in sorted(texts):
        ids = [
            *tokenizer.encode(texts[key] or "", add_special_tokens=False).ids,
            end_id,
        ]
        expected.append((key, len(all_ids), len(ids), ids))
        all_ids += ids
    store = TokenStore.open(output)
    assert read_token_ids(output, store.id_type) == all_ids
    lookup_keys_df = docs.select("doc_id").union(spark.range(1000, 1200))
    assert (
        sorted(store.fetch(lookup_keys_df).drop("shard", "offset").collect())
        == expected
    )
    assert [store.get(key).tolist() for key, *_ in expected] == [
        ids for *_, ids in expected
    ]
    assert all(store.get(key) is None for key in range(1000, 1200))


def test_failed_task_attempts_leave_no_partial_output(
    spark, output, monkeypatch, by_word, library
):
    def fail_first_attempt(*args):
        for batch in token_store._draft_shards(*args):
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")
            yield batch

    monkeypatch.setattr(token_store, "_draft_shards", fail_first_attempt)
    texts = ["long " * 500_000, "more " * 500_000, "last"]
    store = write_token_store(make_docs_df(spark, texts), output, by_word, 1)
    assert len(read_token_ids(output, store.id_type)) == 1_000_004
    assert store.get(2).tolist() == [
        *library.encode("last", add_special_tokens=False).ids,
        1,
    ]


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(
    spark, output, by_word
):
    store = write_token_store(make_docs_df(spark, []), output, by_word, 1)
    assert store.get(0) is None
    assert store.fetch(make_docs_df(spark, ["a"])).collect() == []
    with pytest.raises(FileExistsError):
        write_token_store(make_docs_df(spark, []), output, by_word, 1)
