"""Tokenize batches of text using a ``tokenizer.json`` file and the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shardwright.llm.batches import build_list_array
from shardwright.llm.words import Words
from shardwright.tasks import column_to_list

CACHED_WORDS = 1_500_000

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
# Latin, Greek and Cyrillic letters, which normalization never combines with one another.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
# Some letters compose with a combining mark only in lowercase, so A-Z followed by a mark must not
# be lowercased early. Code points missing from Arrow's Unicode tables may also be marks.
_CAPITAL_WITH_MARK = r"[A-Z][^\p{L}\p{N}\p{P}\p{S}\p{Z}\p{Cc}]"
_PROBE_TEXT = "It's  two\nLines. Über ΟΔΟΣ " + " ".join(
    f"Ab{sign}{sign}c" for sign in punctuation
)


class TextEncoder:
    """Encodes texts without truncation, padding or added special tokens.

    Set ``by_word`` for a tokenizer that is case-insensitive, drops whitespace and splits letters
    from punctuation. Each distinct word is then tokenized once and cached, which produces the same
    ids several times faster.
    """

    def __init__(self, path: str | os.PathLike, by_word: bool = False):
        self._tokenizer = Tokenizer.from_file(os.fspath(path))
        self._by_word = by_word
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._spellings = dict(self._letter_spellings()) if by_word else {}
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        if self.encode(pa.array([_PROBE_TEXT]))[0].tolist() != self._ids_of_text(
            _PROBE_TEXT
        ):
            raise ValueError(f"{path} cannot be applied word by word")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        # Fall back to full-text encoding where case matters, including texts with special tokens.
        needs_fallback = np.full(len(texts), not self._by_word)
        for pattern in (_CAPITAL_WITH_MARK, *map(re.escape, self._added)):
            needs_fallback |= np.asarray(pc.match_substring_regex(texts, pattern))
        ids = self._encode_by_word(texts.filter(~needs_fallback))
        if needs_fallback.any():
            fallback_ids = pa.array(
                map(self._ids_of_text, column_to_list(texts.filter(needs_fallback))),
                _TOKEN_IDS_TYPE,
            )
            ids = pa.concat_arrays([ids, fallback_ids]).take(
                np.argsort(np.argsort(needs_fallback, stable=True))
            )
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _ids_of_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _letter_spellings(self) -> Iterator[tuple[int, str]]:
        """Yield (code point, pre-tokenized form) for letters that stay alphabetic when normalized."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        for letter in _LETTERS if normalizer and pre_tokenizer else "":
            if (normalized := normalizer.normalize_str(letter)).isalpha():
                yield ord(letter), pre_tokenizer.pre_tokenize_str(normalized)[0][0]

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = Words.between_spaces(texts)
        words.cut_before_punctuation()
        dict_encoded = words.strings().dictionary_encode()
        ids = self._through_cache(dict_encoded.dictionary).take(dict_encoded.indices)
        return build_list_array(ids.values, ids.offsets.to_numpy()[words.bounds])

    def _through_cache(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct ``words``, tokenizing only the cache misses.

        When the cache exceeds its size limit, it is reset to the words in this batch.
        """
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays(
            [self._ids, pa.array(self._ids_of_words(new_words), _TOKEN_IDS_TYPE)]
        )
        ids = self._ids.take(cache_indices)
        if len(self._words) > CACHED_WORDS or self._ids.nbytes > 64 * CACHED_WORDS:
            self._words, self._ids = words, ids
        return ids

    def _ids_of_words(self, words: pa.Array) -> Iterator[list[int]]:
        """Yield the token ids of each word.

        Letter-only words are normalized with a translation table and passed directly to the model.
        """
        tokenize = self._tokenizer.model.tokenize
        letters = set(map(chr, self._spellings))
        for word in column_to_list(words):
            if letters.issuperset(word):
                yield [token.id for token in tokenize(word.translate(self._spellings))]
            else:
                yield self._ids_of_text(word)
