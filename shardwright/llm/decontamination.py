"""Detect benchmark items in documents by comparing sliding windows of each item's length.

1. A window is a run of consecutive words, at any position, with the same length as some item, or
   the whole document if that is shorter. Windows whose shingles are mostly absent from the items of
   that length cannot pass step 4 and are skipped.
2. A 64-bit SimHash is computed over the words of each remaining window.
3. Candidates are the items within a Hamming radius. Two such fingerprints nearly match in at least
   one block of bits, so probing each block's neighbours finds every candidate. Without a radius,
   prefix filtering is used: candidates are the items with a key shingle in the window. An item's
   keys are its rarest shingles, enough that no window can reach the similarity threshold without one.
4. Each candidate is verified by the exact weighted overlap of its word shingles.

The corpus is only scanned, never shuffled. The index is broadcast in shards based on the measured
benchmark size, with one corpus scan per shard.
"""

from __future__ import annotations

import logging
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from shardwright.llm.batches import (
    lengths_to_offsets,
    map_arrow_batches,
    lengths_to_parent_indices,
    ranges,
    iter_runs,
    text_or_empty,
    with_arrow_columns,
)
from shardwright.llm.words import Words
from shardwright.operators.joins import fits_broadcast
from shardwright.operators.numbering import require_positive
from shardwright.scratch import materialize

LEAK_SCHEMA = "doc_id long, item_id long, first_word long, n_words long, distance int, similarity double"

_PREFILTER_BITS = 24
_WINDOWS_PER_BATCH = 512

_log = logging.getLogger("shardwright")


@dataclass(frozen=True)
class LeakOptions:
    """Leak detection settings. A window leaks an item if it meets the ``similarity`` threshold.

    Similarity is the weight of the shared shingles divided by the larger of the two total weights.
    A shingle's weight is the byte length of its words, so runs of short function words count least.
    An item with fewer than ``shingle_words`` words is a single shingle and must match exactly.

    The two SimHashes must also be within ``radius`` bits, a check that very rarely rejects a window
    just above the threshold; None disables it. Items with fewer than ``min_words`` words are
    skipped, and :func:`find_skipped_items` lists them. ``blocks`` affects only speed, and
    ``index_bytes`` (bytes of item text per scan) affects only memory use.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    radius: int | None = 20
    blocks: int = 7
    index_bytes: int = 16 << 20
    min_words: int = 1

    def __post_init__(self):
        require_positive(
            shingle_words=self.shingle_words,
            index_bytes=self.index_bytes,
            min_words=self.min_words,
        )
        radius = self.radius or 0
        if not (
            0 < self.similarity <= 1 and 0 <= radius <= 64 and 2 <= self.blocks <= 64
        ):
            raise ValueError(
                "similarity must be in (0, 1], radius in 0..64 and blocks in 2..64"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, options: LeakOptions = LeakOptions()
) -> DataFrame:
    """Return the best-matching window of each document's ``text`` for each leaked ``benchmark`` item.

    The output schema is :data:`LEAK_SCHEMA`, and ties in similarity go to the earliest window. Words
    are case-insensitive runs of letters and digits, or single Chinese and Japanese characters, so
    punctuation and line breaks do not prevent a match.

    Null and empty documents have no leaks, and long documents are searched in full. Items that are
    null or contain no words are skipped with a warning, and duplicate items count once.
    Duplicate documents produce duplicate rows, null IDs are preserved, and other columns are
    ignored. If either input is empty, the result is empty.
    """
    return _find_leaks_with_text_hash(docs, benchmark, options).drop("text_hash")


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, options: LeakOptions = LeakOptions()
) -> DataFrame:
    """Return the rows of ``docs``, with all columns, for which :func:`find_leaks` finds no leaks.

    Each row is evaluated on its own text, so a clean row is kept even if its ``doc_id`` is null or
    shared with a contaminated row.
    """
    leaks_df = _find_leaks_with_text_hash(docs, benchmark, options)
    return _join_on_document_key(
        docs, leaks_df.select(_document_key()).distinct(), "left_anti"
    )


def flag_leaks(
    docs: DataFrame, benchmark: DataFrame, options: LeakOptions = LeakOptions()
) -> DataFrame:
    """Add a ``leaks`` array, sorted by ``item_id``, to each row of ``docs``. It is empty for clean rows.

    Rows are evaluated as in :func:`decontaminate`. An existing ``leaks`` column is replaced.
    """
    leaks_df = _find_leaks_with_text_hash(docs, benchmark, options)
    details = struct(*leaks_df.drop("doc_id", "text_hash").columns)
    doc_leaks_df = leaks_df.groupBy(_document_key()).agg(
        sort_array(collect_set(details)).alias("leaks")
    )
    flagged_df = _join_on_document_key(docs.drop("leaks"), doc_leaks_df, "left")
    return flagged_df.withColumn("leaks", coalesce("leaks", array()))


def find_skipped_items(
    benchmark: DataFrame, options: LeakOptions = LeakOptions()
) -> DataFrame:
    """Return the ``benchmark`` rows that are too short to search for, with an ``n_words`` column."""
    word_counts_df = with_arrow_columns(
        benchmark, text_or_empty(), _count_words, "n_words long"
    )
    return word_counts_df.where(col("n_words") < options.min_words)


def _count_words(texts: pa.Array) -> list:
    return [_tokenize_words(texts).counts]


def _tokenize_words(texts: pa.Array) -> Words:
    words = Words.without_punctuation(texts)
    words.cut_around_ideographs()
    return words


def _document_key() -> Column:
    return struct("doc_id", "text_hash").alias("document")


def _join_on_document_key(docs: DataFrame, leaks_df: DataFrame, how: str) -> DataFrame:
    leaks_df = (
        broadcast(leaks_df)
        if fits_broadcast(leaks_df)
        else leaks_df.hint("shuffle_hash")
    )
    joined_df = docs.join(
        leaks_df, struct(*_document_key_columns(docs)) == leaks_df["document"], how
    )
    return joined_df.drop(leaks_df["document"]) if how == "left" else joined_df


def _document_key_columns(docs: DataFrame) -> list[Column]:
    text_hash = xxhash64(docs["text"]).alias("text_hash")
    return [docs["doc_id"].cast("long").alias("doc_id"), text_hash]


def _find_leaks_with_text_hash(
    docs: DataFrame, benchmark: DataFrame, options: LeakOptions
) -> DataFrame:
    """Return the leaks with a ``text_hash`` column to distinguish texts that share a ``doc_id``."""
    sc = docs.sparkSession.sparkContext
    texts = docs.select(*_document_key_columns(docs), text_or_empty())
    items_df = benchmark.select(col("item_id").cast("long"), text_or_empty()).distinct()
    total_bytes = items_df.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
    n_shards = math.ceil(total_bytes / options.index_bytes)

    leak_dfs = []
    output_schema = f"{LEAK_SCHEMA}, text_hash long"
    for shard in range(n_shards):
        shard_df = items_df.where(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
        )
        index = sc.broadcast(BenchmarkIndex(shard_df.toArrow(), options))
        if n_skipped := index.value.n_skipped:
            _log.warning("%d benchmark items are too short to be looked for", n_skipped)
        leak_dfs.append(
            materialize(
                map_arrow_batches(
                    texts, "text", partial(_scan_batch, index), output_schema
                )
            )
        )
        index.destroy()
    return reduce(DataFrame.unionAll, leak_dfs)


def compute_simhashes(
    hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the bitwise majority of each window's hashes. Window starts and ends must be ascending."""
    lengths = np.minimum(np.diff(starts, append=starts[-1] + sizes[-1]), sizes)
    covered_hashes = hashes[ranges(starts, lengths)]
    offsets = lengths_to_offsets(lengths)[:-1]
    bit_counts = np.zeros((len(covered_hashes) + 1, 64), np.int32)
    np.cumsum(
        np.unpackbits(covered_hashes.view(np.uint8)).reshape(-1, 64),
        axis=0,
        out=bit_counts[1:],
    )
    return np.packbits(
        2 * (bit_counts[offsets + sizes] - bit_counts[offsets]) > sizes[:, None]
    ).view(np.uint64)


class HammingIndex:
    """Index of grouped fingerprints for Hamming radius search, using multi-index hashing."""

    def __init__(
        self, fingerprints: np.ndarray, groups: np.ndarray, radius: int, blocks: int
    ):
        self._fingerprints = fingerprints
        self._radius = radius
        self._blocks = []
        for bits in np.array_split(np.arange(64), blocks):
            shift, width = int(bits[0]), len(bits)
            flip_masks = [
                sum(1 << bit for bit in flipped_bits)
                for count in range(radius // blocks + 1)
                for flipped_bits in combinations(range(width), count)
            ]
            keys = _compute_block_keys(fingerprints, groups, shift, width)
            order = np.argsort(keys)
            self._blocks.append(
                (shift, width, np.array(flip_masks), keys[order], order)
            )

    def near(
        self, fingerprints: np.ndarray, group: int
    ) -> Iterator[tuple[int, int, int]]:
        """Return (query index, entry index, distance) for all matches in ``group`` within the radius."""
        matches = []
        for shift, width, flip_masks, keys, order in self._blocks:
            probes = (
                _compute_block_keys(fingerprints, group, shift, width)[:, None]
                ^ flip_masks
            )
            probe_idx, key_idx = _find_matching_indices(keys, probes.ravel())
            query_idx = probe_idx // len(flip_masks)
            entry_idx = order[key_idx]
            distance = np.bitwise_count(
                fingerprints[query_idx] ^ self._fingerprints[entry_idx]
            )
            matches += np.column_stack([query_idx, entry_idx, distance])[
                distance <= self._radius
            ].tolist()
        return iter(sorted(set(map(tuple, matches))))


def _compute_block_keys(
    fingerprints: np.ndarray, groups, shift: int, width: int
) -> np.ndarray:
    return (fingerprints >> shift & (1 << width) - 1).astype(np.int64) | groups << width


def _find_matching_indices(
    sorted_keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs of indices into ``queries`` and ``sorted_keys`` whose values are equal."""
    match_starts = np.searchsorted(sorted_keys, queries)
    counts = np.searchsorted(sorted_keys, queries, "right") - match_starts
    return lengths_to_parent_indices(counts), ranges(match_starts, counts)


class _Shingles:
    """The hash and weight of the shingle that starts at each word."""

    def __init__(self, words: Words, width: int):
        self.hashes = words.shingles(width)
        self._width = width
        byte_offsets = np.pad(
            lengths_to_offsets(words.ends - words.starts), (0, width - 1), "edge"
        )
        self.weights = (byte_offsets[width:] - byte_offsets[:-width]).astype(np.int32)

    def bag(self, start: int, size: int) -> Counter:
        """Return the total weight of each distinct shingle in a window of ``size`` words."""
        window = slice(start, start + size - self._width + 1)
        bag = Counter()
        for shingle, weight in zip(
            self.hashes[window].tolist(), self.weights[window].tolist()
        ):
            bag[shingle] += weight
        return bag


class _PrefixFilter:
    """Index of each item's rarest shingles, enough that the rest cannot reach the similarity threshold."""

    def __init__(self, words: Words, shingles: _Shingles, options: LeakOptions):
        self._sizes = words.counts
        self._width = options.shingle_words
        counts = np.maximum(words.counts - self._width + 1, 0)
        positions = ranges(words.bounds[:-1], counts)
        items = lengths_to_parent_indices(counts)
        bounds = lengths_to_offsets(counts)
        _, inverse, frequencies = np.unique(
            shingles.hashes[positions], return_inverse=True, return_counts=True
        )
        positions = positions[np.lexsort((frequencies[inverse], items))]

        cumulative_weights = lengths_to_offsets(shingles.weights[positions])
        suffix_weights = cumulative_weights[bounds[items + 1]] - cumulative_weights[:-1]
        is_key = suffix_weights / suffix_weights[bounds[items]] >= options.similarity
        keys = pa.table(
            {"shingle": shingles.hashes[positions[is_key]], "item": items[is_key]}
        )
        keys = keys.group_by(["shingle", "item"]).aggregate([]).sort_by("shingle")
        self._keys = keys["shingle"].to_numpy()
        self._items = keys["item"].to_numpy()

    def held(
        self, shingles: _Shingles, starts: np.ndarray, size: int
    ) -> tuple[np.ndarray, ...]:
        """Return sorted (window, item) index pairs for items of ``size`` words with a key in the window."""
        span = size - self._width + 1
        positions = ranges(
            starts, np.minimum(np.diff(starts, append=starts[-1] + span), span)
        )
        positions = positions[positions < len(shingles.hashes)]
        query_idx, entry_idx = _find_matching_indices(
            self._keys, shingles.hashes[positions]
        )
        is_same_size = self._sizes[self._items[entry_idx]] == size
        positions = positions[query_idx[is_same_size]]
        items = self._items[entry_idx[is_same_size]]
        lo, hi = np.searchsorted(starts, [positions - span, positions], "right")
        encoded_pairs = ranges(lo, hi - lo) * len(self._sizes) + np.repeat(
            items, hi - lo
        )
        return np.divmod(np.unique(encoded_pairs), len(self._sizes))


class BenchmarkIndex:
    """Fingerprint and shingle index built from a table of ``item_id`` and ``text``."""

    def __init__(self, items: pa.Table, options: LeakOptions):
        word_counts = _tokenize_words(items["text"].combine_chunks()).counts
        widths = np.minimum(word_counts, options.shingle_words) * (
            word_counts >= options.min_words
        )
        self.n_skipped = np.count_nonzero(widths == 0)
        self._by_width = [
            _ItemIndex(
                items.filter(widths == width), replace(options, shingle_words=width)
            )
            for width in np.unique(widths[widths > 0]).tolist()
        ]

    def leaks(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield :data:`LEAK_SCHEMA` rows, with the index into ``texts`` in place of ``doc_id``."""
        words = _tokenize_words(texts)
        for index in self._by_width:
            yield from index.leaks(words)


class _ItemIndex:
    """Index for one shingle width. Each item must contain at least one full shingle."""

    def __init__(self, items: pa.Table, options: LeakOptions):
        self._options = options
        self._ids = items["item_id"].to_pylist()
        words = _tokenize_words(items["text"].combine_chunks())
        self._shingles = _Shingles(words, options.shingle_words)
        self._starts = words.bounds[:-1]
        counts = words.counts - options.shingle_words + 1

        batches = (
            slice(n, n + _WINDOWS_PER_BATCH)
            for n in range(0, len(counts), _WINDOWS_PER_BATCH)
        )
        fingerprints = np.concatenate(
            [
                compute_simhashes(
                    words.hashes, self._starts[batch], words.counts[batch]
                )
                for batch in batches
            ]
        )
        self._fingerprints = fingerprints
        if options.radius is None:
            self._index = _PrefixFilter(words, self._shingles, options)
        else:
            self._index = HammingIndex(
                fingerprints, words.counts, options.radius, options.blocks
            )

        shingles = self._shingles.hashes[ranges(self._starts, counts)]
        pairs = pa.table({"shingle": shingles, "size": np.repeat(words.counts, counts)})
        pairs = pairs.group_by(["shingle", "size"]).aggregate([]).sort_by("shingle")
        self._known = pairs["shingle"].to_numpy()
        self._known_sizes = pairs["size"].to_numpy()
        prefilter_bits = min(_PREFILTER_BITS, len(pairs).bit_length() + 6)
        self._sieve = np.zeros(1 << prefilter_bits, bool)
        self._sieve_shift = 64 - prefilter_bits
        self._sieve[self._known >> self._sieve_shift] = True

    def leaks(self, words: Words) -> Iterator[tuple]:
        shingles = _Shingles(words, self._options.shingle_words)
        best_matches = {}
        for size, starts in self._windows(words, shingles):
            rows = words.text_of(starts).tolist()
            lengths = np.minimum(words.counts[rows], size)
            fingerprints = compute_simhashes(words.hashes, starts, lengths)
            for window, item, distance in self._candidates(
                fingerprints, shingles, starts, size
            ):
                row, start, length = rows[window], starts[window], lengths[window]
                best_similarity = (
                    best_matches[row, item][-1] if (row, item) in best_matches else 0
                )
                if best_similarity == 1:
                    continue
                window_bag = shingles.bag(start, length)
                item_bag = self._shingles.bag(self._starts[item], size)
                similarity = (window_bag & item_bag).total() / max(
                    window_bag.total(), item_bag.total()
                )
                if (
                    similarity >= self._options.similarity
                    and similarity > best_similarity
                ):
                    best_matches[row, item] = (
                        start - words.bounds[row],
                        length,
                        distance,
                        similarity,
                    )
        return (
            (row, self._ids[item], *leak) for (row, item), leak in best_matches.items()
        )

    def _candidates(
        self,
        fingerprints: np.ndarray,
        shingles: _Shingles,
        starts: np.ndarray,
        size: int,
    ) -> Iterator[tuple[int, int, int]]:
        """Return the sorted (index into ``starts``, item, SimHash distance) candidates to verify."""
        if self._options.radius is not None:
            return self._index.near(fingerprints, size)
        windows, items = self._index.held(shingles, starts, size)
        distances = np.bitwise_count(fingerprints[windows] ^ self._fingerprints[items])
        return zip(windows.tolist(), items.tolist(), distances.tolist())

    def _windows(
        self, words: Words, shingles: _Shingles
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (size, starts) batches of windows that share enough shingle weight with items of that size."""
        positions = np.flatnonzero(self._sieve[shingles.hashes >> self._sieve_shift])
        query_idx, entry_idx = _find_matching_indices(
            self._known, shingles.hashes[positions]
        )
        order = np.argsort(self._known_sizes[entry_idx], kind="stable")
        positions = positions[query_idx][order]
        sizes = self._known_sizes[entry_idx][order]
        cumulative_weights = lengths_to_offsets(shingles.weights)

        for run_start, run_end in iter_runs(sizes):
            size = int(sizes[run_start])
            hits = positions[run_start:run_end]
            span = size - self._options.shingle_words + 1
            n_new_windows = np.minimum(np.diff(hits, prepend=-1), span)
            starts = ranges(hits - n_new_windows + 1, n_new_windows)
            rows = words.text_of(starts)
            lengths = np.minimum(words.counts[rows], size)
            ends = starts + lengths - self._options.shingle_words + 1
            is_valid_window = (starts + lengths <= words.bounds[rows + 1]) & (
                ends > starts
            )
            starts = starts[is_valid_window]
            ends = ends[is_valid_window]
            cumulative_hit_weights = lengths_to_offsets(shingles.weights[hits])
            hit_weights = np.diff(
                cumulative_hit_weights[np.searchsorted(hits, [starts, ends])], axis=0
            )[0]
            total_weights = cumulative_weights[ends] - cumulative_weights[starts]
            starts = starts[hit_weights / total_weights >= self._options.similarity]
            for offset in range(0, len(starts), _WINDOWS_PER_BATCH):
                yield size, starts[offset : offset + _WINDOWS_PER_BATCH]


def _scan_batch(index: Broadcast, piece: pa.RecordBatch) -> list:
    row_indices, *leak_columns = (
        list(zip(*index.value.leaks(piece["text"]))) or [()] * 6
    )
    row_indices = pa.array(row_indices, pa.int64())
    return [
        piece["doc_id"].take(row_indices),
        *leak_columns,
        piece["text_hash"].take(row_indices),
    ]
