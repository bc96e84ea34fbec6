"""Synthetic documents for testing the text operators."""

from __future__ import annotations

import random

DOCS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "word",
    "It's  café ΟΔΟΣ İstanbul é ́x 漢字かな 😀👩‍👩‍👧 ٣4½\r\n\n  don'T      x\x1c\x85y\x00z ",
    "a<|endoftext|>b <|startoftext|> <|endoftext|><|endoftext|> <|ENDOFTEXT|>",
    "a" * 5000 + " " * 3000 + "ab=" * 700 + "日本" * 400,
]


def random_text(rng: random.Random, n_words: int) -> str:
    syllables = ["ka", "to", "mi", "ren", "sul", "ö", "ba", "th", "eux", "no"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def make_docs_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
