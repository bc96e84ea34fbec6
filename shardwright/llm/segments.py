"""Compute signatures of shingle sets by partitioning the hash space into segments.

Two sets that meet the similarity threshold differ in at most ``tolerance(smaller size)`` shingles,
so sets that differ in more segments than that cannot be similar. Sets are grouped into bands by
size, and each band partitions the hash space into slightly more segments than its sets may differ
in (Deng, Li, Wen and Feng, 2015).
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import cached_property

import numpy as np

from shardwright.llm.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
)
from shardwright.llm.words import mix

_BAND_GROWTH_FACTOR = Fraction(3, 2)
# Spare segments let a set skip segments that are empty or contain only boilerplate.
_SPARE_SHARE, _SPARE_SEGMENTS = Fraction(1, 5), 2


class SizeBands:
    """Set size bands. Band ``b`` has maximum size ``largest[b]`` and ``segments[b]`` segments."""

    def __init__(self, threshold: float):
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, not {threshold}"
            )
        upper_bounds = [8]
        while upper_bounds[-1] < 2**31:
            next_bound = math.ceil(
                upper_bounds[-1] * max(_BAND_GROWTH_FACTOR, 1 / self.threshold)
            )
            upper_bounds.append(min(next_bound, 2**31))
        self.largest = np.array(upper_bounds)
        required = [self.tolerance(size) + 1 for size in upper_bounds]
        self.segments = np.array(
            [int(n * (1 + _SPARE_SHARE)) + _SPARE_SEGMENTS for n in required]
        )

    def tolerance(self, size):
        """Return the maximum number of shingles by which a set can differ from a similar set."""
        return size * (1 - self.threshold).numerator // self.threshold.numerator

    def band_of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.largest, sizes)

    def entries(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pair each set's index with its own band, and the band below if it may contain a match."""
        min_match_size = -(
            -sizes * self.threshold.numerator // self.threshold.denominator
        )
        lowest_band = self.band_of(min_match_size)
        band_counts = (self.band_of(sizes) - lowest_band + 1) * (sizes > 0)
        return lengths_to_parent_indices(band_counts), ranges(lowest_band, band_counts)

    def equal_segments(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return the minimum number of segments a set shares with any similar set in the band."""
        return self.segments[bands] - self.tolerance(
            np.minimum(sizes, self.largest[bands])
        )


class Segments:
    """All segments of a batch of sets, for every band that each set is assigned to.

    ``row`` (the set index), ``band``, ``number`` and ``signatures`` have one element per segment.
    Identical subsets in the same segment have the same signature.
    """

    def __init__(self, hashes: np.ndarray, offsets: np.ndarray, bands: SizeBands):
        sizes = np.diff(offsets)
        rows, band_ids = bands.entries(sizes)
        n_segments = bands.segments[band_ids]
        self.row = np.repeat(rows, n_segments)
        self.band = np.repeat(band_ids, n_segments)
        self.number = ranges(0, n_segments)

        self._shingles = hashes[ranges(offsets[rows], sizes[rows])]
        scale = np.repeat(np.minimum(n_segments, 2**32).astype(np.uint64), sizes[rows])
        segment_ids = ((self._shingles >> 32) * scale >> 32).astype(np.int64)
        self._segment_of = segment_ids + np.repeat(
            lengths_to_offsets(n_segments)[:-1], sizes[rows]
        )
        self._sums = mix(self.number << 8 | self.band)
        np.add.at(self._sums, self._segment_of, self._shingles)

    @cached_property
    def signatures(self) -> np.ndarray:
        return mix(self._sums).view(np.int64)

    def deletions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's segment index and that segment's signature without the shingle."""
        return self._segment_of, mix(
            self._sums[self._segment_of] - self._shingles
        ).view(np.int64)
