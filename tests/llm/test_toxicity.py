"""Test fuzzy matching, context weighting and model training. All insults are synthetic."""

import math
import random
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shardwright.llm.lexicon import FuzzyLexicon, get_max_edit_distance
from shardwright.llm.toxicity import ToxicityModel, score_toxicity
from shardwright.llm.toxicity_training import train_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    edited,
    make_docs_df,
    get_executed_plan,
    random_text,
)

LABELS_SCHEMA = "doc_id long, toxic int"
WORDS = st.text("abc", min_size=1, max_size=12)


@cache
def distance(a, b):
    if not (a and b):
        return len(a + b)
    costs = [
        distance(a[1:], b) + 1,
        distance(a, b[1:]) + 1,
        distance(a[1:], b[1:]) + (a[0] != b[0]),
    ]
    if len(a) > 1 and a[:2] == b[1::-1]:
        costs.append(distance(a[2:], b[2:]) + 1)
    return min(costs)


def score_texts(model, *texts):
    return list(map(model.score, *model.find_hits(pa.array(texts))))


@settings(deadline=None)
@given(st.sets(WORDS, min_size=1, max_size=12), st.randoms(use_true_random=True))
def test_automaton_matches_reference_edit_distance(terms, rng):
    lexicon = FuzzyLexicon(terms)
    for term in sorted(terms) * 10:
        letters = list(term)
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(letters) + 1)
            letters[pos : pos + rng.randint(0, 2)] = rng.choices(
                "abc", k=rng.randint(0, 2)
            )
        word = "".join(letters) or "a"
        distances = [(t, distance(t, word)) for t in sorted(terms)]
        assert list(lexicon.matches(word)) == [
            (t, n) for t, n in distances if n <= get_max_edit_distance(t)
        ]


@pytest.mark.parametrize(
    "text, is_toxic",
    [
        ("You idiot.", True),
        ("you tupid xmoron", True),
        ("You pitch your tent closer to the shore, said the banker.", False),
        ("what a STUPID, pathetic moron", True),
        ("you are an idoit and a l0ser", True),
        ("such a st*pid, wortless, pathetik m0r0n", True),
        ('The report quotes the message "you stupid, worthless idiot" in full.', False),
        ("> you stupid, worthless idiot\nPlease do not write to me like that.", False),
        ("The word moron was once a clinical term, as was the word imbecile.", False),
        (
            "Where is the whole batch? You lose if you go lower, closer to the moon.",
            False,
        ),
        ("It was a stupid mistake.", False),
    ],
)
def test_flags_misspelled_abuse_but_not_quotations(text, is_toxic):
    assert (score_texts(ToxicityModel(), text)[0] >= 0.7) == is_toxic


def test_first_letter_edits_score_the_same_as_other_edits():
    spellings = ["idoit", "ydiot", "diiot", "diot", "xidiot"]
    scores = set(score_texts(ToxicityModel(), *(f"you {word}" for word in spellings)))
    assert len(scores) == 1 and min(scores) > 0.5


def reference_score(model, words, quoted_positions):
    """Return the expected hits and score for ``words``, given the positions of quoted words."""
    hits, evidence = [], {}
    for pos, word in enumerate(words):
        matches = [(term, distance(term, word)) for term in sorted(model.terms)]
        matches = [
            (t, n)
            for t, n in matches
            if n <= (word not in model.innocents) * get_max_edit_distance(t)
        ]
        if not matches:
            continue
        term, edits = max(
            matches, key=lambda match: model.terms[match[0]] * 0.7 ** match[1]
        )
        preceding = words[max(pos - 4, 0) : pos]
        if pos in quoted_positions:
            context, weight = "quoted", 0.1
        elif "you" in preceding + words[pos : pos + 3]:
            context, weight = "directed", 2
        else:
            context, weight = (
                ("reported", 0.3) if "called" in preceding else ("plain", 1)
            )
        hits.append((pos, word, term, edits, context))
        if preceding[-2:-1] != [word]:
            evidence[pos] = model.terms[term] * 0.7**edits * weight

    total = sum(evidence.values())
    window_sums = [
        sum(evidence.get(pos, 0) for pos in range(n, n + 100))
        for n in range(len(words))
    ]
    adjusted_total = total - len(words) / 1000
    density = 100 * total / (len(words) + 50)
    features = (
        1,
        min(max(adjusted_total, 0), 3),
        math.log(1 + density),
        min(max(window_sums, default=0), 4),
    )
    return hits, 1 / (
        1 + math.exp(-sum(a * b for a, b in zip(model.coefficients, features)))
    )


def test_hits_contexts_and_scores_match_reference_implementation(spark):
    rng = random.Random(20)
    model = ToxicityModel(
        {"grobnik": 0.9, "grobnak": 0.4, "zut": 0.6}, frozenset(["probnik"])
    )
    keywords = (
        "grobnik grobnak grobnok rgobnik robnik probnik zut zutt you called".split()
    )
    texts, expected = [], []
    for n_phrases in range(60):
        phrases, words, quoted_positions = [], [], set()
        for _ in range(n_phrases):
            phrase = rng.choices(keywords + ["so"] * 3 * n_phrases, k=rng.randint(1, 6))
            is_quoted = rng.random() < 0.15
            quoted_positions.update(
                range(len(words), len(words) + is_quoted * len(phrase))
            )
            phrases.append(
                ("“{}”" if is_quoted else "{}").format(" ".join(phrase)).capitalize()
            )
            words += phrase
        texts.append(". ".join(phrases))
        expected.append(reference_score(model, words, quoted_positions))

    rows = sorted(score_toxicity(make_docs_df(spark, texts), model).collect())

    assert [row.hits for row in rows] == [hits for hits, _ in expected]
    assert [row.score for row in rows] == pytest.approx(
        [score for _, score in expected]
    )


def test_training_handles_long_texts_and_column_name_collisions_and_logs_truncation(
    spark, caplog
):
    rng = random.Random(21)
    insults = ["grobnik", "zwärgle" * 10]
    texts = [
        " ".join([random_text(rng, 30), *insults * (n % 4 == 0)]) for n in range(80)
    ]
    texts.append(random_text(rng, 100_000))
    docs = make_docs_df(spark, texts).withColumns({"toxic": lit("x"), "bands": lit(1)})
    labels = docs.selectExpr(
        "doc_id", "int(doc_id % 4 = 0 AND doc_id < 80) AS toxic", "1 AS text"
    )
    empty_model = ToxicityModel({}, frozenset())

    assert train_toxicity(docs, labels, seed=empty_model).terms.keys() >= set(insults)
    assert "is cut" not in caplog.text
    assert len(train_toxicity(docs, labels, max_terms=1, seed=empty_model).terms) == 1
    assert "is cut to its first 1 terms" in caplog.text


def test_learned_lexicon_is_accurate_on_held_out_documents(spark):
    rng = random.Random(13)
    insults = ["grobnik", "zwärgle", "plonkart", "fizzwit", "drekkel"]

    def make_toxic_text(n_words):
        words = random_text(rng, n_words).split() + rng.choices(
            insults, k=2 + n_words // 60
        )
        return " ".join(rng.sample(words, len(words)))

    labels = [int(rng.random() < 0.15) for _ in range(900)]
    texts = [
        make_toxic_text(n) if y else random_text(rng, n)
        for y in labels
        for n in [rng.randint(10, 400)]
    ]
    template = make_toxic_text(200) + " tulip garden"
    texts[:60], labels[:60] = [edited(rng, template, 2) for _ in range(60)], [1] * 60
    train_labels = [*enumerate(labels[:600]), (0, 0), (1, None), (None, 1), (5000, 1)]
    docs = make_docs_df(spark, texts)
    model = train_toxicity(
        docs, spark.createDataFrame(train_labels, LABELS_SCHEMA), max_examples=500
    )

    held_out = sorted(
        score_toxicity(docs, model).select("doc_id", "predicted").collect()
    )[600:]
    assert sum(row.predicted != labels[row.doc_id] for row in held_out) <= 2
    misspelled_score, benign_score = score_texts(
        model, "grobnick plonkrat fizwit", "tulip garden " * 3
    )
    assert misspelled_score >= 0.7 > benign_score


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    filler = random_text(random.Random(14), 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "you idiot",
        "you idiot",
        f"{filler} you stupid moron {filler}",
    ]
    docs = make_docs_df(spark, texts).withColumns(
        {"Score": lit("x"), "predicted": lit("y")}
    )
    scored = score_toxicity(docs, ToxicityModel())
    assert sorted(scored.columns) == ["doc_id", "hits", "predicted", "score", "text"]
    assert "Exchange" not in get_executed_plan(scored)
    rows = sorted(scored.collect())
    assert [row.predicted for row in rows] == [0] * len(EDGE_CASE_TEXTS) + [1] * 3
    assert all(0 <= row.score <= 1 for row in rows)
    assert rows[-2].hits == [(1, "idiot", "idiot", 0, "directed")]


@pytest.mark.parametrize("texts, labels", [([], []), (["a", None], [(0, 1), (1, 1)])])
def test_falls_back_to_seed_model_when_a_class_is_missing(spark, texts, labels):
    docs = make_docs_df(spark, texts)
    model = train_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert model == ToxicityModel()
    assert score_toxicity(docs, model).count() == len(texts)
