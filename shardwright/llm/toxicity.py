"""Lexicon-based toxicity scoring with fuzzy matching and quotation detection.

Each distinct word in a batch is looked up in the :class:`FuzzyLexicon`. A hit takes its term's
weight, discounted per edit and scaled by context: down inside quotation marks or after "called" or
"the word", and doubled near "you". A logistic model turns the total, density and sliding-window
peak of the hit weights into a score. Scoring is a single pass with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shardwright.llm.batches import text_or_empty, with_arrow_columns
from shardwright.llm.lexicon import FuzzyLexicon, Match
from shardwright.llm.words import Words
from shardwright.tasks import column_to_list

# Common English insults, used as the default lexicon and as the seed for training.
SEED_TERMS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dickhead",
    "disgusting",
    "douchebag",
    "dumbass",
    "fuck~",
    "idiot",
    "idiotic",
    "imbecile",
    "jackass",
    "loser",
    "moron",
    "moronic",
    "motherfuck~",
    "pathetic",
    "scum",
    "scumbag",
    "shithead",
    "slut",
    "stupid",
    "wanker",
    "whore",
    "worthless",
)
# Benign words within one or two edits of a seed term.
SEED_ALLOWLIST = (
    "apathetic",
    "banker",
    "batch",
    "bathetic",
    "birch",
    "boron",
    "boronic",
    "botch",
    "bustard",
    "butch",
    "canker",
    "chore",
    "closer",
    "cretan",
    "digesting",
    "discussing",
    "disguising",
    "disputing",
    "distrusting",
    "ditch",
    "hanker",
    "hitch",
    "idiom",
    "itch",
    "laser",
    "loner",
    "looser",
    "lose",
    "loses",
    "lover",
    "lower",
    "moon",
    "mormon",
    "morn",
    "morton",
    "pitch",
    "poser",
    "ranker",
    "shore",
    "tanker",
    "walker",
    "wander",
    "where",
    "whole",
    "whorl",
    "whose",
    "witch",
    "wore",
)
# Cue words for reported abuse and for abuse directed at someone.
REPORTING_WORDS = frozenset(
    b"called calling calls insult insults quote quoted said says slur term word words wrote".split()
)
ADDRESSING_WORDS = frozenset(b"u ur you your youre yourself".split())

CONTEXT_WEIGHTS = {"quoted": 0.1, "reported": 0.3, "plain": 1.0, "directed": 2.0}
WEIGHT_PER_EDIT = 0.7
QUOTE_WINDOW, CUE_WINDOW, PEAK_WINDOW = 16, 4, 100

_QUOTATION_PATTERN = re.compile(
    r"""(?<!\w)"(?=\S)[^"]*"|(?<!\w)'(?=\S).*?'(?!\w)|„[^“]*“|“[^”]*”|‘.*?’(?!\w)|«[^»]*»"""
)
_QUOTED_LINE_PATTERN = re.compile(r"\n\s*>[^\n]*\Z")
_HITS_TYPE = (
    "array<struct<position long, word string, term string, edits int, context string>>"
)


class TermHit(NamedTuple):
    """A word that matches a lexicon term. ``position`` is its zero-based word index in the text."""

    position: int
    word: str
    term: str
    edits: int
    context: str


@dataclass(frozen=True)
class ToxicityModel:
    """Term weights (0 to 1), a fuzzy-match allowlist and logistic regression coefficients.

    The defaults need no training; :func:`~shardwright.llm.toxicity_training.train_toxicity` learns
    all three from labelled documents in any language.
    """

    terms: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_TERMS, 1.0)
    )
    innocents: frozenset[str] = frozenset(SEED_ALLOWLIST)
    coefficients: Sequence[float] = (-5.0, 0.5, 2.0, 1.5)

    def __reduce__(self):
        return type(self), (self.terms, self.innocents, self.coefficients)

    @cached_property
    def _lexicon(self) -> FuzzyLexicon:
        return FuzzyLexicon(self.terms)

    def best_match(self, word: str) -> Match | None:
        matches = self._lexicon.matches(word)
        if not matches:
            return None
        candidates = [
            match for match in matches if not (match.edits and word in self.innocents)
        ]
        return max(candidates, key=self._weight, default=None)

    def _weight(self, match: Match) -> float:
        return self.terms[match.term] * WEIGHT_PER_EDIT**match.edits

    def find_hits(self, texts: pa.Array) -> tuple[list[list[TermHit]], np.ndarray]:
        """Return the lexicon hits and the word count of each text."""
        words = split_words(texts)
        encoded = words.strings().dictionary_encode()
        vocab = column_to_list(encoded.dictionary)
        codes = encoded.indices.to_numpy()
        matches = list(map(self.best_match, vocab))
        hit_indices = np.flatnonzero(
            np.fromiter(map(bool, matches), bool, len(matches))[codes]
        )

        hits = [[] for _ in range(len(texts))]
        for word_idx, row in zip(
            hit_indices.tolist(), words.text_of(hit_indices).tolist()
        ):
            code = codes[word_idx]
            position = word_idx - int(words.bounds[row])
            context = _classify_context(words, row, word_idx)
            hits[row].append(TermHit(position, vocab[code], *matches[code], context))
        return hits, words.counts

    def score(self, hits: Sequence[TermHit], n_words: int) -> float:
        return sigmoid(np.dot(self.coefficients, features(hits, n_words, self.terms)))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if ``score >= threshold``) and ``hits`` columns.

    Only ``text`` is read, and it is never truncated. Null or empty text is scored as having no
    hits. Duplicate rows get the same score, and empty input gives empty output. Existing columns
    with these three names are replaced; all others pass through.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> list:
        hits, n_words = broadcast_model.value.find_hits(texts)
        return [list(map(broadcast_model.value.score, hits, n_words)), hits]

    scored = with_arrow_columns(
        docs, text_or_empty(), score_batch, f"score double, hits {_HITS_TYPE}"
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def split_words(texts: pa.Array) -> Words:
    return Words.without_punctuation(texts, joiners=b"@$*")


def features(
    hits: Sequence[TermHit], n_words: int, terms: Mapping[str, float]
) -> list[float]:
    """Return the feature vector: an intercept and the total, density and peak of the hit weights.

    Consecutive repeats of a word count at most twice. The total is reduced in proportion to text
    length, to offset the incidental hits found in any long text.
    """
    if not hits:
        return [1.0, 0.0, 0.0, 0.0]
    repeats = {(hit.position + 2, hit.word) for hit in hits}
    hits = [hit for hit in hits if (hit.position, hit.word) not in repeats]
    weights = [
        terms[h.term] * WEIGHT_PER_EDIT**h.edits * CONTEXT_WEIGHTS[h.context]
        for h in hits
    ]
    positions = np.array([hit.position for hit in hits])
    cumsum = np.cumsum([0, *weights])
    peak = (
        cumsum[np.searchsorted(positions, positions + PEAK_WINDOW)] - cumsum[:-1]
    ).max()
    adjusted_total = np.clip(cumsum[-1] - n_words / 1000, 0, 3)
    return [
        1.0,
        adjusted_total,
        np.log1p(100 * cumsum[-1] / (n_words + 50)),
        min(peak, 4),
    ]


def sigmoid(log_odds):
    return (1 + np.tanh(log_odds / 2)) / 2


def _classify_context(words: Words, row: int, word_idx: int) -> str:
    row_start, row_end = words.bounds[row : row + 2]
    low = word_idx - QUOTE_WINDOW
    high = word_idx + QUOTE_WINDOW
    start_byte = words.starts[low] if low > row_start else words.text_starts[row]
    end_byte = words.starts[high] if high < row_end else words.text_starts[row + 1]
    prefix = (
        "\n" * int(low <= row_start)
        + words.data[start_byte : words.starts[word_idx]].decode()
    )
    window = prefix + words.data[words.starts[word_idx] : end_byte].decode()
    quotations = _QUOTATION_PATTERN.finditer(window)
    if _QUOTED_LINE_PATTERN.search(prefix) or any(
        q.start() < len(prefix) < q.end() for q in quotations
    ):
        return "quoted"

    def get_words(start: int, stop: int) -> set[bytes]:
        indices = range(max(start, row_start), min(stop, row_end))
        return {words.data[words.starts[i] : words.ends[i]] for i in indices}

    if (
        get_words(word_idx - CUE_WINDOW, word_idx + CUE_WINDOW // 2 + 1)
        & ADDRESSING_WORDS
    ):
        return "directed"
    return (
        "reported"
        if get_words(word_idx - CUE_WINDOW, word_idx) & REPORTING_WORDS
        else "plain"
    )
