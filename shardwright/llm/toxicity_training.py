"""Train a toxicity lexicon and its coefficients on a bounded sample of labelled documents.

Word counts are aggregated in Spark. Only the selected terms and four features per example are
collected to the driver.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    desc,
    explode,
    greatest,
    lit,
    when,
    xxhash64,
)

from shardwright.llm.batches import (
    map_arrow_batches,
    lengths_to_parent_indices,
    find_run_offsets,
    text_or_empty,
    with_arrow_columns,
)
from shardwright.llm.lexicon import STEM_MARKER
from shardwright.llm.toxicity import ToxicityModel, features, sigmoid, split_words
from shardwright.llm.words import mix
from shardwright.operators.numbering import require_positive
from shardwright.scratch import materialize, scratch_scope
from shardwright.session import task_count
from shardwright.tasks import column_to_list

# Prefixes of these lengths are also candidate terms, so that inflected forms share their counts.
STEM_LENGTHS = (4, 6)
# Assumed fraction of toxic documents among those that contain a truly abusive term.
TERM_PRECISION = 0.95
# Prior log odds of being abusive, for an unknown word and for a seed term.
PRIOR_LOG_ODDS, SEED_LOG_ODDS = -8.0, 4.0

_MIN_LOG_ODDS = -2.0
_MINHASH_BANDS = 8
_L2_PENALTY = 0.5

_log = logging.getLogger("shardwright")


@dataclass(frozen=True)
class _LogOddsIncrements:
    """The change in a term's log odds for each toxic or clean document that contains it."""

    toxic: float
    clean: float

    def log_odds(self, prior, n_toxic, n_clean):
        return prior + n_toxic * self.toxic + n_clean * self.clean


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int | None = None,
    seed: ToxicityModel = ToxicityModel(),
) -> ToxicityModel:
    """Refine the ``seed`` model on up to ``max_examples`` labelled documents, sampled by hash.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Every likely abusive term in the sample is
    kept, weighted by its probability of being abusive, and benign fuzzy matches are allowlisted.
    ``max_terms`` caps the learned terms, and ten times that caps the learned allowlist; a warning
    is logged if either is truncated. Exact and near duplicates count once, because their rare
    words would otherwise all look abusive.

    Null ids and labels are skipped, null text is treated as empty, and conflicting labels resolve
    to 1. Long texts and words are not truncated, and other columns of both tables are ignored.
    ``seed`` is returned unchanged unless both classes are present.
    """
    require_positive(
        max_examples=max_examples, max_terms=1 if max_terms is None else max_terms
    )
    with scratch_scope():
        examples = materialize(
            _drop_near_duplicates(_sample(docs, labels, max_examples))
        )
        chars_by_class = dict(
            examples.groupBy("toxic").agg(F.sum(F.length("text") + 1)).collect()
        )
        if len(chars_by_class) < 2:
            return seed
        base_rate = min(
            max(chars_by_class[True] / sum(chars_by_class.values()), 0.02), 0.8
        )
        increments = _LogOddsIncrements(
            math.log(TERM_PRECISION / base_rate),
            math.log((1 - TERM_PRECISION) / (1 - base_rate)),
        )
        counts = materialize(_count_terms(examples))
        weights = _compute_term_weights(counts, increments, seed, max_terms)
        model = replace(seed, terms=weights[None])
        allowlist = _build_allowlist(counts, model, max_terms and 10 * max_terms)
        model = replace(model, innocents=seed.innocents | allowlist)

        featurize = partial(_leave_one_out_features, model, weights)
        table = map_arrow_batches(
            examples, "text", featurize, "toxic boolean, x array<double>"
        ).toArrow()
    rows = np.array(sorted([row["toxic"], *row["x"]] for row in table.to_pylist()))
    return replace(
        model,
        coefficients=_fit_logistic_regression(
            rows[:, 1:], rows[:, 0], np.array(seed.coefficients)
        ),
    )


def _sample(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", "text")
    return texts.join(broadcast(sampled_labels), "doc_id").select(
        "doc_id", "toxic", text_or_empty()
    )


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Keep examples that have the lowest ``doc_id`` of their class in all their MinHash bands."""
    with_bands = materialize(
        with_arrow_columns(
            sample, col("text"), _compute_minhash_bands, "bands array<long>"
        )
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("toxic", "band"))
    duplicate_ids = (
        with_bands.select("doc_id", "toxic", explode("bands").alias("band"))
        .withColumn("first", min_doc_id)
        .where("doc_id > first")
        .select("doc_id")
        .distinct()
    )
    deduplicated = with_bands.join(
        broadcast(duplicate_ids), "doc_id", "left_anti"
    ).select("toxic", "text")
    return deduplicated.repartition(task_count(sample.sparkSession), "text").distinct()


def _compute_minhash_bands(texts: pa.Array) -> list:
    hashes, offsets = split_words(texts).shingle_sets(2)
    has_words = np.diff(offsets) > 0
    signatures = np.zeros((2 * _MINHASH_BANDS, len(texts)), np.uint64)
    for row in signatures:
        hashes = mix(hashes)
        row[has_words] = np.minimum.reduceat(hashes, offsets[:-1][has_words])
    return [(signatures[::2] ^ signatures[1::2]).view(np.int64).T.tolist()]


def _count_terms(examples: DataFrame) -> DataFrame:
    """Count the toxic and clean examples containing each word, and sum those counts per stem."""
    word_counts = map_arrow_batches(
        examples, "text", _count_words, "word string, n_toxic long, n_clean long"
    )
    word = col("word")
    stems = [
        when(F.length(word) >= length, concat(word.substr(1, length), lit(STEM_MARKER)))
        for length in STEM_LENGTHS
    ]
    return (
        word_counts.withColumn("term", explode(array(word, *stems)))
        .dropna(subset="term")
        .groupBy("term")
        .agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean"))
    )


def _count_words(piece: pa.RecordBatch) -> list:
    words = split_words(piece["text"])
    encoded = words.strings().dictionary_encode()
    vocab_size = len(encoded.dictionary)
    row_word_keys = np.sort(
        lengths_to_parent_indices(words.counts) * vocab_size
        + encoded.indices.to_numpy()
    )
    rows, codes = np.divmod(
        row_word_keys[find_run_offsets(row_word_keys)[:-1]], max(vocab_size, 1)
    )
    is_toxic = np.asarray(piece["toxic"])[rows]
    counts = [
        np.bincount(codes[mask], minlength=vocab_size) for mask in (is_toxic, ~is_toxic)
    ]
    return [encoded.dictionary, *counts]


def _compute_term_weights(
    counts: DataFrame,
    increments: _LogOddsIncrements,
    seed: ToxicityModel,
    max_terms: int | None,
) -> dict[bool | None, dict[str, float]]:
    """Return term weights keyed by the held-out example: None, toxic (True) or clean (False)."""
    prior = when(col("term").isin(list(seed.terms)), SEED_LOG_ODDS).otherwise(
        PRIOR_LOG_ODDS
    )
    max_log_odds = increments.log_odds(
        prior, col("n_toxic"), greatest(col("n_clean") - 1, lit(0))
    )
    candidates = counts.where((max_log_odds > _MIN_LOG_ODDS) | (prior == SEED_LOG_ODDS))
    selected = _first(
        candidates.orderBy(prior.desc(), max_log_odds.desc(), "term"),
        max_terms,
        "terms",
    )
    term_counts = {term: class_counts for term, *class_counts in selected}
    # Drop stems dominated by one word: they say nothing about other words with the same prefix.
    for word, (n_toxic, _) in list(term_counts.items()):
        for stem in {word[:length] + STEM_MARKER for length in STEM_LENGTHS} - {word}:
            if (
                stem in term_counts
                and stem not in seed.terms
                and 2 * n_toxic > term_counts[stem][0]
            ):
                del term_counts[stem]
    term_counts = dict.fromkeys(seed.terms, (0, 0)) | term_counts

    def compute_weight(term: str, held_out: bool | None) -> float:
        remaining_counts = np.subtract(
            term_counts[term], [held_out is True, held_out is False]
        ).clip(0)
        term_prior = SEED_LOG_ODDS if term in seed.terms else PRIOR_LOG_ODDS
        return float(sigmoid(increments.log_odds(term_prior, *remaining_counts)))

    return {
        label: {term: compute_weight(term, label) for term in term_counts}
        for label in (None, True, False)
    }


def _build_allowlist(
    counts: DataFrame, model: ToxicityModel, limit: int | None
) -> frozenset[str]:
    """Return words that fuzzy-match a term but occur mostly in clean examples."""

    def is_fuzzy_match(words: pa.Array) -> list:
        return [
            [
                bool(match and match.edits)
                for match in map(model.best_match, column_to_list(words))
            ]
        ]

    words = counts.where(~col("term").endswith(STEM_MARKER))
    clean_words = words.where("n_clean > 1 and n_clean > n_toxic")
    fuzzy_matches = with_arrow_columns(
        clean_words, col("term"), is_fuzzy_match, "alike boolean"
    ).where("alike")
    selected = _first(
        fuzzy_matches.orderBy(desc("n_clean"), "term"), limit, "innocent look-alikes"
    )
    return frozenset(row.term for row in selected)


def _first(df: DataFrame, limit: int | None, description: str) -> list[Row]:
    rows = df.collect() if limit is None else df.take(limit + 1)
    if limit is not None and len(rows) > limit:
        _log.warning(
            "the toxicity lexicon is cut to its first %d %s; raise max_terms",
            limit,
            description,
        )
    return rows[:limit]


def _leave_one_out_features(
    model: ToxicityModel, weights: dict, piece: pa.RecordBatch
) -> list:
    """Featurize each example with leave-one-out weights, so that it is treated like unseen text."""
    examples = zip(*model.find_hits(piece["text"]), piece["toxic"].to_pylist())
    return [
        piece["toxic"],
        [features(hits, n, weights[toxic]) for hits, n, toxic in examples],
    ]


def _fit_logistic_regression(
    inputs: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> tuple[float, ...]:
    """Fit logistic regression by damped Newton steps, with L2 regularization towards ``prior``."""
    coefficients = prior.copy()
    for _ in range(100):
        scores = sigmoid(inputs @ coefficients)
        gradient = inputs.T @ (scores - labels) + _L2_PENALTY * (coefficients - prior)
        hessian = (inputs.T * scores * (1 - scores)) @ inputs + _L2_PENALTY * np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, 2 * np.abs(step).max())
    return tuple(coefficients.round(6).tolist())
