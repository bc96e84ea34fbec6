"""Vectorized word tokenization and shingling for batches of texts."""

from __future__ import annotations

from functools import cached_property
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from shardwright.llm.batches import lengths_to_offsets, ranges

_IS_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_IS_WORD_BYTE = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))
_LETTER_OR_PUNCTUATION = np.int8(
    [(chr(byte) in ascii_letters) - (chr(byte) in punctuation) for byte in range(256)]
).tobytes()
# Non-ASCII punctuation and symbols in UTF-8: (lead byte, second byte min, second byte max, length).
_MULTIBYTE_SEPARATORS = (
    (0xC2, 0x80, 0xBF, 2),
    (0xE2, 0x80, 0xAF, 3),
    (0xE3, 0x80, 0x80, 3),
    (0xF0, 0x9F, 0x9F, 4),
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 48


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.view(np.uint64) + 0x9E3779B97F4A7C15
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


class Words:
    """A tokenized batch of texts, where word ``i`` is ``data[starts[i]:ends[i]]``.

    Text ``t`` starts at word index ``bounds[t]`` and byte offset ``text_starts[t]``.
    """

    def __init__(self, data: bytes, text_starts: np.ndarray, in_word: np.ndarray):
        self.data = data
        self.text_starts = text_starts
        self._in_word = in_word
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self._set_words(boundaries[::2].copy(), boundaries[1::2].copy())

    def _set_words(self, starts: np.ndarray, ends: np.ndarray) -> None:
        self.starts, self.ends = starts, ends
        self.bounds = np.searchsorted(starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Tokenize on ASCII whitespace, lowercasing only A-Z."""
        data, text_starts = _concat_as_lines(texts)
        return cls(
            data.lower(),
            text_starts,
            np.frombuffer(data.translate(_IS_NOT_SPACE), bool),
        )

    @classmethod
    def without_punctuation(cls, texts: pa.Array, joiners: bytes = b"") -> Words:
        """Tokenize into lowercase alphanumeric runs, keeping joiners between two alphanumerics."""
        data, text_starts = _concat_as_lines(pc.utf8_lower(texts))
        byte_values = np.frombuffer(data, np.uint8)
        in_word = np.frombuffer(data.translate(_IS_WORD_BYTE), bool).copy()
        for lead_byte, low, high, length in _MULTIBYTE_SEPARATORS:
            positions = np.flatnonzero(byte_values == lead_byte)
            positions = positions[
                (byte_values[positions + 1] >= low)
                & (byte_values[positions + 1] <= high)
            ]
            in_word[positions[:, None] + np.arange(length)] = False
        for joiner in joiners:
            positions = np.flatnonzero(byte_values == joiner)
            in_word[positions] = in_word[positions - 1] & in_word[positions + 1]
        return cls(data, text_starts, in_word)

    def cut_before_punctuation(self) -> None:
        """Split words wherever ASCII punctuation follows an ASCII letter."""
        char_classes = np.frombuffer(
            self.data.translate(_LETTER_OR_PUNCTUATION), np.int8
        )
        self._cut_at(np.flatnonzero(char_classes[:-1] - char_classes[1:] == 2) + 1)

    def cut_around_ideographs(self) -> None:
        """Make each Chinese or Japanese character a word, as those scripts have no spaces."""
        byte_values = np.frombuffer(self.data, np.uint8)
        positions = np.flatnonzero((byte_values >= 0xE3) & (byte_values <= 0xE9))
        boundaries = np.union1d(positions, positions + 3)
        if len(
            split_points := boundaries[
                self._in_word[boundaries - 1] & self._in_word[boundaries]
            ]
        ):
            self._cut_at(split_points)

    def _cut_at(self, split_points: np.ndarray) -> None:
        self._set_words(
            *(
                np.sort(np.append(offsets, split_points))
                for offsets in (self.starts, self.ends)
            )
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def strings(self) -> pa.StringArray:
        offsets = lengths_to_offsets(self.ends - self.starts).astype(np.int32)
        word_bytes = np.frombuffer(self.data, np.uint8)[self._in_word]
        buffers = pa.py_buffer(offsets), pa.py_buffer(word_bytes)
        return pa.StringArray.from_buffers(len(self.starts), *buffers)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed eight bytes at a time."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = mix(
            mix(lengths)
            ^ (uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for word_idx in pending:
            hashes[word_idx] = xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def shingles(self, width: int) -> np.ndarray:
        """Hash the ``width``-word shingle starting at each word, truncated where its text ends."""
        padding = (width - 1) * np.arange(len(self.bounds))
        positions = ranges((self.bounds + padding)[:-1], self.counts)
        padded = np.zeros(self.bounds[-1] + padding[-1], np.uint64)
        padded[positions] = self.hashes
        hashes = padded
        for shift in range(1, width):
            hashes = mix(hashes[:-1]) + padded[shift:]
        return mix(hashes[positions])

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes, and the per-text offsets.

        A text of fewer than ``width`` words has one shingle, and a text without words has none.
        """
        counts = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        hashes = self.shingles(width)[ranges(self.bounds[:-1], counts)]
        offsets = lengths_to_offsets(counts)
        for start, end in zip(offsets, offsets[1:]):
            hashes[start:end].sort()
        is_run_start = np.ones(len(hashes) + 1, bool)
        is_run_start[1:-1] = hashes[1:] != hashes[:-1]
        is_run_start[offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        return hashes[run_starts[:-1]], np.searchsorted(run_starts, offsets)


def _concat_as_lines(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts and their offsets. Newlines keep words from spanning texts."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return b"\n".join([*encoded, b""]), lengths_to_offsets(
        [len(text) + 1 for text in encoded]
    )
