"""Test that sequence packing preserves all token IDs with low padding and few document splits."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from shardwright.llm import sequence_packing
from shardwright.llm.queries import WORD_TOKENIZER, get_tokenizer_path
from shardwright.llm.sequence_packing import (
    BestFitPacker,
    PackingOptions,
    DocumentPiece,
    pack_sequences,
)
from shardwright.llm.text_encoder import TextEncoder
from tests import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, DOCS_SCHEMA, make_docs_df, random_text
from tests.model import assert_rows, group
from tests.samples import read_tree


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(get_tokenizer_path(WORD_TOKENIZER), by_word=True)


def place_pieces(packer, sizes):
    for key, size in enumerate(sizes):
        yield from packer.place(DocumentPiece(key, 0, size, np.arange(size)))


def assert_round_trip(packed, rows, end_id, options):
    """Assert that each token is in exactly one piece and pieces fill sequences contiguously."""
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(WORD_TOKENIZER)))
    expected, actual = Counter(), Counter()
    for key, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        expected.update((key, len(ids), *entry) for entry in enumerate(ids))
    pieces = sorted(packed.pieces().collect(), key=lambda piece: piece.offset)
    sequences = group(pieces, lambda piece: piece.sequence_id)
    padded = sorted(packed.padded(pad_id=0).collect())
    assert (
        [row.sequence_id for row in padded]
        == sorted(sequences)
        == list(range(len(padded)))
    )
    for row in padded:
        input_ids = []
        positions = []
        padding = [0] * (options.length - row.n_tokens)
        for piece in sequences[row.sequence_id]:
            ids = np.frombuffer(piece.ids, "<u4").tolist()
            assert (piece.offset, piece.length) == (len(input_ids), len(ids)) and ids
            actual.update(
                (piece.doc_id, piece.doc_tokens, *e)
                for e in enumerate(ids, piece.start)
            )
            input_ids = input_ids + ids
            positions = [*positions, *range(len(ids))]
        assert (row.input_ids, row.positions) == (
            input_ids + padding,
            positions + padding,
        )
    assert actual == expected
    assert (
        sum(options.length - row.n_tokens > options.max_padding for row in padded) <= 1
    )
    return pieces


@given(st.lists(st.integers(1, 20), max_size=60), st.integers(1, 5))
def test_emitted_windows_match_reference_bounded_best_fit(sizes, max_open_windows):
    loads, expected = [], []
    for size in sizes:
        candidates = [load for load in loads if load + size <= 20]
        if candidates:
            loads.remove(max(candidates))
        elif len(loads) == max_open_windows and size < 20:
            expected.append(loads.pop(loads.index(max(loads))))
        load = max(candidates, default=0) + size
        (expected if load == 20 else loads).append(load)

    packer = BestFitPacker(
        PackingOptions(20, max_open_windows, max_padding=20), max_open_windows
    )

    assert [20 - window.room for window in place_pieces(packer, sizes)] == expected
    assert [20 - window.room for window in packer.windows] == sorted(
        loads, reverse=True
    )


@given(st.lists(st.just(11) | st.integers(1, 70), max_size=60), st.integers(0, 4))
def test_padding_is_bounded_for_any_piece_sizes(sizes, max_padding):
    packer = BestFitPacker(PackingOptions(20, 3, max_padding), 3)

    windows = [*place_pieces(packer, sizes), *packer.drain()]

    assert (
        all(0 <= window.room <= max_padding for window in windows)
        and len(packer.windows) <= 1
    )
    pieces = [piece for window in windows + packer.windows for piece in window.pieces]
    assert all(piece.ids[0] == piece.start for piece in pieces)
    assert sorted((piece.doc_id, n) for piece in pieces for n in piece.ids) == [
        (key, n) for key, size in enumerate(sizes) for n in range(size)
    ]


@pytest.mark.parametrize(("end_id", "max_padding"), [(1, 2), (70_000, 256)])
def test_round_trip_with_edge_case_rows_and_multiple_merges(
    spark, monkeypatch, written_plans, encoder, end_id, max_padding
):
    monkeypatch.setattr(sequence_packing, "WINDOWS_PER_MERGE", 4)
    rng = random.Random(19)
    options = PackingOptions(256, 8, max_padding)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 20_000),
        *(random_text(rng, n % 70) for n in range(300)),
    ]
    rows = [*enumerate(texts), (20, texts[20]), (20, "other"), (None, "no id")]
    docs = spark.createDataFrame(rows, DOCS_SCHEMA).withColumns(
        {"ids": lit(0), "offset": lit("x")}
    )

    packed = pack_sequences(docs, encoder, end_id, options)

    pieces = assert_round_trip(packed, rows, end_id, options)
    assert len(written_plans) > 2 and "Exchange" not in written_plans[0]
    if max_padding == options.length:
        assert all(piece.start % options.length == 0 for piece in pieces)
        assert (
            sum(piece.length for piece in pieces)
            > 0.95 * 256 * packed.sequences.count()
        )


@pytest.mark.parametrize("n_texts", [0, 30])
def test_shards_contain_padded_sequences_in_order(spark, output, encoder, n_texts):
    texts = [random_text(random.Random(n), 3 * n) for n in range(n_texts)]
    packed = pack_sequences(make_docs_df(spark, texts), encoder, 1, PackingOptions(64))

    locations_df = packed.write_shards(output, pad_id=7, shard_size=4, prefix="train-")

    records = [
        ((path, pos, offset), plain.parse_features(record))
        for path, content in sorted(read_tree(output).items())
        for pos, (offset, _, record) in enumerate(plain.frames(content))
    ]
    rows = sorted(packed.padded(pad_id=7).collect())
    assert [
        {name: values for name, (_, values) in features.items()}
        for _, features in records
    ] == [
        {name: np.ravel(value).tolist() for name, value in row.asDict().items()}
        for row in rows
    ]
    assert_rows(
        locations_df, [(i, *location) for i, (location, _) in enumerate(records)]
    )
    assert [location[:2] for location, _ in records] == [
        (f"train-{i // 4:05d}.tfrecord", i % 4) for i in range(len(rows))
    ]


def test_task_retry_does_not_duplicate_tokens(spark, monkeypatch, encoder):
    def fail_first_attempt(*args):
        yield from sequence_packing._pack_texts(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    monkeypatch.setattr(sequence_packing, "_pack_texts", fail_first_attempt)
    texts = [random_text(random.Random(n), 50 * n) for n in range(40)]

    packed = pack_sequences(make_docs_df(spark, texts), encoder, 1)

    assert_round_trip(packed, enumerate(texts), 1, PackingOptions())


@pytest.mark.parametrize(("n_tokens", "length"), [(8, 8), (9, 2048)])
def test_padding_can_be_skipped_for_power_of_two_lengths(
    spark, encoder, n_tokens, length
):
    packed = pack_sequences(make_docs_df(spark, ["the " * (n_tokens - 1)]), encoder, 1)

    (row,) = packed.padded(pad_id=7, except_powers_of_two=True).collect()

    assert row.input_ids[n_tokens - 1 :] == [1] + [7] * (length - n_tokens)
    assert (row.n_tokens, len(row.positions)) == (n_tokens, length)


def test_empty_input_returns_no_sequences(spark, encoder):
    assert pack_sequences(make_docs_df(spark, []), encoder, 1).pieces().collect() == []
