"""Byte-level BPE encoding and decoding that matches the output of the ``tokenizers`` library.

Each word is stored as its tokens plus a contiguous array of merge ranks, one per adjacent pair. The
lowest-ranked pair is merged and the two neighbouring ranks are recomputed, until no pair can be
merged. These steps are vectorized across all distinct words in a batch, with one row per word.
Scanning for the minimum rank is quadratic in word length, so the rare long words use a heap instead.

No shuffle is needed. The vocabulary is broadcast, as its size does not depend on the corpus.
"""

from __future__ import annotations

import heapq
import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers.pre_tokenizers import ByteLevel

from shardwright.llm.batches import (
    lengths_to_offsets,
    get_list_lengths,
    build_list_array,
    ranges,
    text_or_empty,
    with_arrow_columns,
)

SHORT_WORD_BYTES = 64

# The pattern that byte-level tokenizers use to split text into words.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Regex engines classify recently added Unicode characters differently, so the rare texts that
# contain one fall back to the pre-tokenizer from the ``tokenizers`` library.
_UNASSIGNED_CHAR_PATTERN = r"[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}\p{Co}]"
_NO_MERGE = np.uint32(0xFFFFFFFF)


class ByteBpe:
    """Byte-level BPE tokenizer (vocabulary, merges and special tokens) from a ``tokenizer.json``."""

    def __init__(self, path: str | os.PathLike):
        config = json.loads(Path(path).read_text("utf-8"))
        _validate_byte_level_config(config)
        vocabulary = config["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._byte_ids = np.array([vocabulary[char] for char in alphabet], np.int32)
        self._pairs = np.array(
            [vocabulary[a] << 32 | vocabulary[b] for a, b in merges], np.int64
        )
        self._merged = np.array([vocabulary[a + b] for a, b in merges], np.int32)

        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        self._token_bytes = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        has_unassigned_chars = pc.match_substring_regex(
            texts, _UNASSIGNED_CHAR_PATTERN
        ).to_pylist()
        words_per_text = list(map(self._words, texts.to_pylist(), has_unassigned_chars))
        words = pa.concat_arrays(words_per_text).dictionary_encode()
        ids_per_word = self._encode_words(words.dictionary).take(words.indices)
        word_offsets = lengths_to_offsets(
            [len(text_words) for text_words in words_per_text]
        )
        return build_list_array(
            ids_per_word.values, ids_per_word.offsets.to_numpy()[word_offsets]
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._token_bytes))
        )
        tokens = self._token_bytes.take(valid_ids).fill_null(b"")
        joined = pc.binary_join(
            build_list_array(tokens, lengths_to_offsets(get_list_lengths(ids))), b""
        )
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    @cached_property
    def _special_pattern(self) -> regex.Pattern:
        longest_first = sorted(self._special, key=len, reverse=True)
        return regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

    def _words(self, text: str, has_unassigned_chars: bool) -> pa.StringArray:
        words = []
        pretokenize = (
            _pretokenize_with_library
            if has_unassigned_chars
            else _PRETOKENIZE_PATTERN.findall
        )
        for segment in self._special_pattern.split(text):
            words += [segment] if segment in self._special else pretokenize(segment)
        return pa.array(words, pa.string())

    @cached_property
    def _pair_index(self) -> pd.Index:
        return pd.Index(self._pairs)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return (
            self._pair_index.get_indexer(pairs.ravel())
            .astype(np.uint32)
            .reshape(pairs.shape)
        )

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode each word, starting from one token ID per byte.

        Merging is done in place: a word's final IDs overwrite the start of its slice of the buffer.
        """
        lengths = pc.binary_length(words).to_numpy().astype(np.int64)
        starts = lengths_to_offsets(lengths)[:-1]
        ids = self._byte_ids[
            np.frombuffer(words.buffers()[2] or b"", np.uint8, lengths.sum())
        ]
        special_indices = (
            pc.index_in(words, pa.array(self._special, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        is_special = special_indices >= 0
        ids[starts[is_special]] = np.array(list(self._special.values()))[
            special_indices[is_special]
        ]
        lengths[is_special] = 1

        long_word_indices = np.flatnonzero(lengths > SHORT_WORD_BYTES)
        self._merge_short_words(ids, starts, lengths)
        for i in long_word_indices:
            merged = self._merge_long_word(ids[starts[i] :][: lengths[i]].tolist())
            ids[starts[i] :][: len(merged)], lengths[i] = merged, len(merged)
        return build_list_array(
            ids[ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def _merge_short_words(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply BPE merges to all short words, updating ``ids`` and ``lengths`` in place.

        Each iteration merges one pair in every active word. A word becomes active once the
        decreasing ``width`` reaches its length.
        """
        max_width = lengths[lengths <= SHORT_WORD_BYTES].max(initial=0)
        active_words = np.empty(0, np.int64)
        tokens, ranks = np.empty((0, max_width), np.int32), np.empty(
            (0, max_width), np.uint32
        )
        for width in range(max_width, 0, -1):
            columns = np.arange(width)
            new_words = np.flatnonzero(lengths == width)
            new_tokens = ids[starts[new_words, None] + columns]
            new_ranks = np.full(new_tokens.shape, _NO_MERGE)
            new_ranks[:, :-1] = self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])
            active_words = np.concatenate([active_words, new_words])
            tokens, ranks = np.vstack([tokens, new_tokens]), np.vstack(
                [ranks, new_ranks]
            )

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            done = min_ranks == _NO_MERGE
            (
                ids[starts[active_words[done], None] + columns],
                lengths[active_words[done]],
            ) = (tokens[done], width)

            keep_mask = (columns != merge_pos[:, None] + 1) & ~done[:, None]
            active_words, merge_pos, min_ranks = (
                active_words[~done],
                merge_pos[~done],
                min_ranks[~done],
            )
            tokens, ranks = (
                matrix[keep_mask].reshape(len(active_words), width - 1)
                for matrix in (tokens, ranks)
            )
            rows = np.arange(len(active_words))
            tokens[rows, merge_pos], ranks[rows, merge_pos] = (
                self._merged[min_ranks],
                _NO_MERGE,
            )
            for pair_pos in (merge_pos - 1, merge_pos):
                valid_rows = np.flatnonzero((pair_pos >= 0) & (pair_pos < width - 2))
                left = pair_pos[valid_rows]
                ranks[valid_rows, left] = self._ranks(
                    tokens[valid_rows, left], tokens[valid_rows, left + 1]
                )

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def _merge_long_word(self, tokens: list[int | None]) -> list[int]:
        size = len(tokens)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))

        def get_rank(left: int) -> int | None:
            if left < 0 or tokens[left] is None or next_pos[left] == size:
                return None
            return self._rank_of_pair.get(tokens[left] << 32 | tokens[next_pos[left]])

        heap = sorted(
            (rank, left) for left in range(size) if (rank := get_rank(left)) is not None
        )
        while heap:
            rank, left = heapq.heappop(heap)
            if rank != get_rank(left):
                continue
            right = next_pos[left]
            tokens[left], tokens[right] = int(self._merged[rank]), None
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pair_pos in (prev_pos[left], left):
                if (rank := get_rank(pair_pos)) is not None:
                    heapq.heappush(heap, (rank, pair_pos))
        return [token for token in tokens if token is not None]


def _pretokenize_with_library(text: str) -> list[str]:
    words = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    return [text[start:end] for _, (start, end) in words]


def _build_byte_alphabet() -> list[str]:
    """Return the printable character that represents each byte in a byte-level vocabulary."""
    unused_code_points = iter(range(256, 512))
    return [
        chr(b if chr(b).isprintable() and b != 0x20 else next(unused_code_points))
        for b in range(256)
    ]


def _validate_byte_level_config(config: dict) -> None:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_model_options))
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError(
            "only byte-level BPE without normalisation or other options is supported"
        )


def encode_texts(docs_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column, without extra tokens, truncation or padding.

    Special tokens that appear in the text are encoded as their IDs. Null or empty text yields an
    empty list, and texts and words may be any length. When ranks tie, the leftmost pair merges
    first. Duplicate rows are preserved, and empty input yields empty output. An existing ``ids``
    column is replaced; all other columns pass through.
    """
    broadcast_tokenizer = docs_df.sparkSession.sparkContext.broadcast(tokenizer)
    return with_arrow_columns(
        docs_df,
        text_or_empty(),
        lambda texts: [broadcast_tokenizer.value.encode(texts)],
        "ids array<int>",
    )


def decode_ids(df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode ``ids``, including special tokens, into a new or replaced ``decoded`` column.

    Null lists, null IDs and unknown IDs decode to empty strings. Invalid UTF-8 becomes U+FFFD. Long
    lists are not truncated, duplicate rows are preserved, and empty input yields empty output.
    """
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(tokenizer)
    return with_arrow_columns(
        df,
        col("ids"),
        lambda ids: [broadcast_tokenizer.value.decode(ids)],
        "decoded string",
    )


def round_trip_texts(docs_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Apply :func:`encode_texts` and :func:`decode_ids` in a single pass, dropping ``text``."""
    broadcast_tokenizer = docs_df.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_and_decode(texts: pa.Array) -> list:
        ids = broadcast_tokenizer.value.encode(texts)
        return [ids, broadcast_tokenizer.value.decode(ids)]

    return_type = "ids array<int>, decoded string"
    return with_arrow_columns(
        docs_df, text_or_empty(), encode_and_decode, return_type, drop=["text"]
    )
