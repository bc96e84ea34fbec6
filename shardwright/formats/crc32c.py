"""Vectorized CRC-32C for batches of byte strings. Spark's ``crc32`` uses a different polynomial.

The checksum is linear, so each group of 16 words can be folded into one word independently. Folding
all groups of all inputs together vectorizes well in NumPy, both for many short inputs and for a few
long ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np

POLYNOMIAL = 0x82F63B78

_WORDS_PER_GROUP = 16
_GROUP_BYTES = 4 * _WORDS_PER_GROUP
_GROUPS_PER_BATCH = 8192
# Leading zeros leave a zeroed CRC register unchanged; these four bytes then set it to 0xFFFFFFFF.
_INIT_BYTES = bytes.fromhex("54641f64")
_PADDING_PREFIXES = [
    bytes((-size - 4) % _GROUP_BYTES) + _INIT_BYTES for size in range(_GROUP_BYTES)
]


def crc32c(chunks: Sequence[bytes | memoryview]) -> np.ndarray:
    """Return the checksum of each chunk as ``uint32``."""
    padded = b"".join(
        [
            part
            for chunk in chunks
            for part in (_PADDING_PREFIXES[len(chunk) % _GROUP_BYTES], chunk)
        ]
    )
    counts = -(
        -(np.fromiter(map(len, chunks), np.int64, len(chunks)) + 4) // _GROUP_BYTES
    )
    words = _fold_words(np.frombuffer(padded, "<u4"), 0)
    level = 1
    while len(words) > len(chunks):
        padding = -counts % _WORDS_PER_GROUP
        aligned = np.zeros(len(words) + padding.sum(), np.uint32)
        aligned[np.arange(len(words)) + np.repeat(padding.cumsum(), counts)] = words
        words = _fold_words(aligned, level)
        counts = (counts + padding) // _WORDS_PER_GROUP
        level = level + 1
    return ~_advance_crc(words, 0)


def _fold_words(words: np.ndarray, level: int) -> np.ndarray:
    groups = words.reshape(-1, _WORDS_PER_GROUP)
    folded = np.empty(len(groups), np.uint32)
    for start in range(0, len(groups), _GROUPS_PER_BATCH):
        state, *columns = groups[start : start + _GROUPS_PER_BATCH].T
        for column in columns:
            state = _advance_crc(state, level) ^ column
        folded[start : start + _GROUPS_PER_BATCH] = state
    return folded


def _advance_crc(state: np.ndarray, level: int) -> np.ndarray:
    """Return the CRC register after processing ``4 * 16**level`` zero bytes."""
    low_table, high_table = _build_lookup_tables(level)
    return low_table.take(state & 0xFFFF) ^ high_table.take(state >> 16)


@cache
def _build_lookup_tables(level: int) -> np.ndarray:
    bits = np.uint32(1) << np.arange(32, dtype=np.uint32)
    for _ in range(_WORDS_PER_GROUP if level else 32):
        bits = (
            _advance_crc(bits, level - 1)
            if level
            else (bits >> 1) ^ ((bits & 1) * POLYNOMIAL)
        )
    tables = np.zeros((2, 1), np.uint32)
    for bit in bits.reshape(2, 16).T:
        tables = np.hstack([tables, tables ^ bit[:, None]])
    return tables
