"""Exact top-k maximum inner product search over integer vectors.

The vectors are materialized once, sorted by descending norm, and are not shuffled again. Each query
gets an initial score threshold from the vectors with the largest norms. Queries are broadcast in
batches of bounded size, and the search prunes in two stages using the Cauchy-Schwarz inequality:

- A query skips a block, or the rest of one, if its norm times the largest vector norm there is
  below its threshold. Vectors whose norm is too small for every query in a batch are never read.
- After rotating onto the block's singular vectors, the leading components account for most of a
  score. Their inner product plus the product of the two residual norms is an upper bound on it.

The remaining candidates are scored exactly as integers, so rounding never affects the result.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator, Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    forall,
    monotonically_increasing_id,
    row_number,
    sqrt,
    struct,
    transform,
    when,
)

from shardwright.llm.batches import (
    get_list_lengths,
    lengths_to_parent_indices,
    ranges,
    find_run_offsets,
    with_arrow_columns,
)
from shardwright.operators.numbering import number_rows, require_positive
from shardwright.scratch import materialize, materialize_measured
from shardwright.session import task_count
from shardwright.tasks import Batches

# Keep enough leading components to capture this fraction of a block's squared norm.
LEADING_ENERGY_FRACTION = 0.8

_QUERIES_PER_STEP, _VECTORS_PER_STEP = 256, 1024
# Bounds are widened by this fraction of the product of the norms, well above any rounding error.
_FLOAT_TOLERANCE = 1e-9
_INT64_INFO = np.iinfo(np.int64)
_MATCH_COLUMNS = ("query_id", "vec_id", "score")

_log = logging.getLogger("shardwright")


def quantize(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null, NaN or infinite."""
    values = col(vector) if isinstance(vector, str) else vector
    values = values.cast("array<double>")
    is_finite = forall(values, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(values, lambda x: floor(x * scale)))


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    block_values: int = 1 << 21,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``vector`` columns; other columns are ignored. Ranks start at 1
    and ties are broken by ascending ``vec_id``. A query with fewer than ``k`` candidates returns
    all of them. ``skip_own_id`` excludes the vector with the same id as the query.

    Rows with a null id, vector or component are dropped. The rest are deduplicated by id, keeping
    the vector that sorts first. Short and empty vectors are zero-padded, and scores are clamped to
    the int64 range. If either input is empty, so is the result. Each vector block and each query
    batch holds about ``block_values`` components.
    """
    require_positive(k=k, block_values=block_values)
    sorted_df, n_vectors, width = _sort_by_norm(_clean_vectors(vectors))
    block_rows = max(block_values // width, 1)
    search_k = k + skip_own_id
    queries_df = _clean_vectors(queries).withColumn(
        "vector", F.slice("vector", 1, width)
    )
    top_norm_vectors = sorted_df.where(col("row") < block_rows).toArrow()
    queries_df, n_queries = materialize_measured(
        _with_score_threshold(queries_df, top_norm_vectors, width, search_k),
        F.count("*"),
    )

    sc = vectors.sparkSession.sparkContext
    match_dfs = []
    pairs_met = sc.accumulator(0)
    match_schema = ", ".join(f"{name} long" for name in _MATCH_COLUMNS)
    for query_batch in _iter_query_batches(queries_df, n_queries, block_rows):
        broadcast_queries = sc.broadcast(query_batch)
        search_fn = partial(
            _search_blocks, broadcast_queries, width, search_k, block_rows, pairs_met
        )
        min_norm = float(query_batch["least_length"].to_numpy().min(initial=math.inf))
        candidates_df = sorted_df.where(col("length") >= min_norm)
        match_dfs.append(materialize(candidates_df.mapInArrow(search_fn, match_schema)))
        broadcast_queries.destroy()
    _log.info(
        "top-k: %d of %d pairs met in a block", pairs_met.value, n_queries * n_vectors
    )

    matches_df = reduce(DataFrame.unionAll, match_dfs).where(
        "query_id != vec_id" if skip_own_id else "true"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    valid_df = typed_df.where(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _sort_by_norm(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """Materialize the vectors by descending norm; return them, their count and the max dimension.

    The norm is stored in ``length``. The lowest ``row`` values belong to the largest norms.
    """
    squared_norm = expr("aggregate(vector, 0D, (total, x) -> total + double(x) * x)")
    sort_keys = (desc("length"), "vec_id")
    n_tasks = task_count(vectors.sparkSession)
    partitioned_df = vectors.withColumn(
        "length", sqrt(squared_norm)
    ).repartitionByRange(n_tasks, *sort_keys)
    sorted_df, (count, width) = materialize_measured(
        partitioned_df.sortWithinPartitions(*sort_keys).withColumn(
            "row", monotonically_increasing_id()
        ),
        struct(F.count("*"), F.max(F.size("vector"))),
    )
    return sorted_df, count, width or 1


def _with_score_threshold(
    queries: DataFrame, top_norm_vectors: pa.Table, width: int, k: int
) -> DataFrame:
    """Add each query's initial pruning thresholds.

    ``to_beat`` is its k-th best score among ``top_norm_vectors``, and ``least_length`` is the
    minimum norm a vector needs to reach that score.
    """
    block = (
        _build_block(top_norm_vectors, width) if len(top_norm_vectors) >= k else None
    )
    broadcast_block = queries.sparkSession.sparkContext.broadcast(block)

    def compute_thresholds(vectors: pa.Array) -> list:
        thresholds = np.full(len(vectors), -np.inf)
        min_norms = np.zeros(len(vectors))
        for rows in _iter_query_chunks(
            np.arange(len(vectors) if broadcast_block.value else 0)
        ):
            query_matrix = _to_matrix(vectors.take(rows), width)
            thresholds[rows] = broadcast_block.value.search(query_matrix, k)[
                2, k - 1 :: k
            ]
            query_norms = np.linalg.norm(query_matrix.astype(np.float64), axis=1) * (
                1 + _FLOAT_TOLERANCE
            )
            min_norms[rows] = thresholds[rows].clip(0) / query_norms.clip(1)
        # A score clamped to the int64 minimum ties with all lower scores, so it can't prune any.
        return [np.where(thresholds > _INT64_INFO.min, thresholds, -np.inf), min_norms]

    return with_arrow_columns(
        queries,
        col("vector"),
        compute_thresholds,
        "to_beat double, least_length double",
    )


def _iter_query_batches(
    queries: DataFrame, n_queries: int, size: int
) -> Iterator[pa.Table]:
    """Yield batches of at most ``size`` queries, grouping those with similar norm thresholds."""
    if n_queries <= size:
        yield queries.toArrow()
        return
    numbered_df = materialize(
        number_rows(queries, "number", ["least_length", "vec_id"])
    )
    for start in range(0, n_queries, size):
        yield numbered_df.where(
            col("number").between(start, start + size - 1)
        ).toArrow()


class NormSortedBlock:
    """Vectors sorted by descending norm, each split into leading SVD components and a residual."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        float_vectors = vectors.astype(np.float64)
        norms = np.linalg.norm(float_vectors, axis=1)
        order = np.lexsort((ids, -norms))
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._lengths = norms[order]
        _, singular_values, axes = np.linalg.svd(
            np.linalg.qr(float_vectors, "r"), full_matrices=False
        )
        energy = np.cumsum(singular_values**2)
        self._axes = axes[
            : np.searchsorted(energy, LEADING_ENERGY_FRACTION * energy[-1]) + 1
        ]
        self._leading, self._remainder = self._rotate(float_vectors[order])
        self.scored_pairs = 0

    def _rotate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        leading = vectors @ self._axes.T
        return leading, np.linalg.norm(vectors - leading @ self._axes, axis=1)

    def search(
        self, queries: np.ndarray, k: int, initial_thresholds: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each query's top ``k`` matches as three rows: query index, vector id and score.

        ``initial_thresholds`` holds each query's k-th best score from other blocks. Matches that
        score lower are omitted.
        """
        float_queries = queries.astype(np.float64)
        norms, (leading, residual_norms) = np.linalg.norm(
            float_queries, axis=1
        ), self._rotate(float_queries)
        top_matches = np.empty((3, 0), np.int64)
        thresholds = (
            np.full(len(queries), -np.inf)
            if initial_thresholds is None
            else initial_thresholds.copy()
        )
        for start in range(0, len(self._ids), _VECTORS_PER_STEP):
            chunk = slice(start, start + _VECTORS_PER_STEP)
            max_scores = norms * self._lengths[start]
            active = np.flatnonzero(max_scores * (1 + _FLOAT_TOLERANCE) >= thresholds)
            if not len(active):
                break
            upper_bounds = leading[active] @ self._leading[chunk].T
            upper_bounds += np.outer(residual_norms[active], self._remainder[chunk])
            is_candidate = (
                upper_bounds
                >= (thresholds - _FLOAT_TOLERANCE * max_scores)[active, None]
            )
            rows = active[is_candidate.any(1)]
            columns = start + np.flatnonzero(is_candidate.any(0))
            if not len(rows):
                continue

            scores = _exact_scores(
                queries[rows], self._vectors[columns], max_scores[rows].max()
            )
            self.scored_pairs += scores.size
            is_match = scores >= thresholds[rows, None]
            kth = max(len(columns) - k, 0)
            if np.count_nonzero(is_match) > k * len(rows):
                is_match &= scores >= np.partition(scores, kth, axis=1)[:, [kth]]
            row, column = np.nonzero(is_match)
            new_matches = np.stack(
                [rows[row], self._ids[columns[column]], scores[row, column]]
            )
            top_matches, ranks = _top_k_per_query(
                np.hstack([top_matches, new_matches]), k
            )
            query_index, _, score = top_matches[
                :, (ranks == k - 1) & (top_matches[2] > _INT64_INFO.min)
            ]
            thresholds[query_index] = score
        return top_matches


def _exact_scores(
    queries: np.ndarray, vectors: np.ndarray, max_score: float
) -> np.ndarray:
    """Compute exact inner products, clamped to the int64 range.

    Integer sums in float64 are exact only up to 2**53, so larger scores use Python integers.
    """
    if max_score < 2**52:
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(
            np.int64
        )
    scores = queries.astype(object) @ vectors.T.astype(object)
    return scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)


def _top_k_per_query(matches: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    query_index, vec_id, score = matches
    matches = matches[:, np.lexsort((vec_id, ~score, query_index))]
    ranks = ranges(0, np.diff(find_run_offsets(matches[0])))
    return matches[:, ranks < k], ranks[ranks < k]


def _search_blocks(
    queries: Broadcast,
    width: int,
    k: int,
    size: int,
    pairs_met: Accumulator,
    batches: Batches,
) -> Batches:
    """Search each block, skipping queries whose norm threshold exceeds the block's largest norm."""
    query_table = queries.value.combine_chunks()
    query_ids = query_table["vec_id"].to_numpy()
    min_norms = query_table["least_length"].to_numpy()
    thresholds = query_table["to_beat"].to_numpy().copy()
    for vectors in _blocks(batches, size):
        active = np.flatnonzero(min_norms <= vectors["length"].to_numpy().max())
        pairs_met.add(len(active) * len(vectors))
        block = _build_block(vectors, width)
        for rows in _iter_query_chunks(active):
            query_matrix = _to_matrix(query_table["vector"].take(rows), width)
            query_index, vec_id, score = block.search(query_matrix, k, thresholds[rows])
            is_kth = (ranges(0, np.diff(find_run_offsets(query_index))) == k - 1) & (
                score > _INT64_INFO.min
            )
            thresholds[rows[query_index[is_kth]]] = score[is_kth]
            yield pa.record_batch(
                [query_ids[rows[query_index]], vec_id, score], names=_MATCH_COLUMNS
            )


def _blocks(batches: Batches, size: int) -> Iterator[pa.Table]:
    buffered_batches = []
    for batch in batches:
        rows = pa.Table.from_batches([*buffered_batches, batch])
        while len(rows) >= size:
            yield rows[:size]
            rows = rows[size:]
        buffered_batches = list(filter(len, rows.to_batches()))
    if buffered_batches:
        yield pa.Table.from_batches(buffered_batches)


def _iter_query_chunks(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[start : start + _QUERIES_PER_STEP]
        for start in range(0, len(rows), _QUERIES_PER_STEP)
    )


def _build_block(vectors: pa.Table, width: int) -> NormSortedBlock:
    return NormSortedBlock(
        vectors["vec_id"].to_numpy(), _to_matrix(vectors["vector"], width)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    lengths = get_list_lengths(vectors)
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[lengths_to_parent_indices(lengths), ranges(0, lengths)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
