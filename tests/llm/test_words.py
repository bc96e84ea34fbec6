"""Test vectorized word splitting and shingling against pure-Python string operations."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shardwright.llm.words import Words

TEXTS = st.lists(
    st.lists(st.sampled_from([*"aAbé \n\x0b\x1c\0", "x" * 8, "y" * 47])).map("".join)
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_shingle_set_sizes_and_overlaps_match_string_sets(texts, width):
    hashes, offsets = Words.between_spaces(pa.array(texts, pa.string())).shingle_sets(
        width
    )
    actual = [
        set(hashes[start:end].tolist()) for start, end in zip(offsets, offsets[1:])
    ]
    expected = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        starts = range(max(len(words) - width + 1, bool(words)))
        expected.append({tuple(words[start : start + width]) for start in starts})
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_splits_words_on_unicode_punctuation():
    texts = pa.array(["«Été»—ÜBER,“quoted”😀x。y", "", "tra$h $5 a$ *"])
    words = Words.without_punctuation(texts, joiners=b"$*")
    assert words.strings().to_pylist() == [
        "été",
        "über",
        "quoted",
        "x",
        "y",
        "tra$h",
        "5",
        "a",
    ]
    assert words.counts.tolist() == [5, 0, 3]
