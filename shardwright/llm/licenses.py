"""Licence scans by sentence rules, in one pass of SQL functions with no shuffle.

A text is cut into sentences, which are normalised and mapped to the identifiers of known licence
sentences. Any other with a legal keyword is ``unknown``. Ordered rules then read the sequence of
identifiers, so a licence text with a clause missing, moved or added is not taken for the original.
"""

from __future__ import annotations

import operator
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from shardwright.llm.batches import text_or_empty
from shardwright.llm.license_rules import DEFAULT_CATALOG, LicenseCatalog

# A single line break ends no sentence, since licence texts are wrapped and set in comments.
_SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)[\"')]*\s|\n[ \t\r#*/;-]*+\n"
_NORMALIZATION_RULES = (
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\p{L}\p{N}.]+", " "),
    ("licenc", "licens"),
    (r"(?:\b|(?<=gpl))v(?:ersion)? ?(?=\d)", " "),
    (r"\.0\b", ""),
    ("  +", " "),
)


def scan_licenses(
    docs: DataFrame, catalog: LicenseCatalog = DEFAULT_CATALOG
) -> DataFrame:
    """Add what each whole ``text`` says about its licence.

    ``license_sentences`` are the identifiers of its legal sentences in order, ``licenses`` the
    distinct licences that the rules find there, sorted, and ``license_category`` the most demanding
    of their categories (``other`` if none fits, ``none`` without a licence).

    A null or empty text has no sentences, and a long one is read to its end. Rows are independent,
    so repeated rows stay repeated and an empty table stays empty. Columns with those three names
    are replaced, and all others pass through.
    """

    def is_legal(text: Column) -> Column:
        return reduce(
            operator.or_, (text.contains(keyword) for keyword in catalog.keywords)
        )

    def may_count(text: Column) -> Column:
        return is_legal(text) | text.rlike(catalog.cue)

    def candidates(text: Column) -> Column:
        sentences = when(may_count(text), split(text, _SENTENCE_END_PATTERN)).otherwise(
            array()
        )
        return F.filter(sentences, may_count)

    def identify(sentence: Column) -> Column:
        otherwise = when(is_legal(sentence), lit(["unknown"])).otherwise(array())
        return _evaluate_once(
            _normalize_sentence(sentence),
            lambda normal: _identify_clauses(normal, catalog, otherwise),
        )

    sentences = _evaluate_once(lower(text_or_empty()), candidates)
    identifiers = flatten(transform(sentences, identify))
    return (
        docs.withColumn("license_sentences", identifiers)
        .withColumn("licenses", _apply_rules(col("license_sentences"), catalog))
        .withColumn("license_category", _categorize_licenses(col("licenses"), catalog))
    )


def _evaluate_once(value: Column, function) -> Column:
    """``function(value)``, computing ``value`` only once however often it is used."""
    return transform(array(value), function)[0]


def _normalize_sentence(sentence: Column) -> Column:
    for pattern, replacement in _NORMALIZATION_RULES:
        sentence = regexp_replace(sentence, pattern, replacement)
    return trim(sentence)


def _identify_clauses(
    sentence: Column, catalog: LicenseCatalog, otherwise: Column
) -> Column:
    """All known sentences in this one, by position; list items often lack a full stop."""
    tried = [
        struct(
            regexp_instr(sentence, lit(pattern)).alias("at"), lit(name).alias("name")
        )
        for name, pattern in catalog.sentences.items()
    ]
    found = sort_array(F.filter(array(*tried), lambda each: each["at"] > 0))["name"]
    return _evaluate_once(
        found, lambda names: when(size(names) > 0, names).otherwise(otherwise)
    )


def _apply_rules(identifiers: Column, catalog: LicenseCatalog) -> Column:
    """Write the sequence as ``<a><b>``, and let each rule replace what it matches by ``[name]``."""
    trace = concat(lit("<"), array_join(identifiers, "><"), lit(">"))
    rules = array(
        *(lit([_rule_to_regex(steps), f"[{name}]"]) for name, steps in catalog.rules)
    )
    rewritten = aggregate(
        rules, trace, lambda seen, r: regexp_replace(seen, r[0], r[1])
    )
    names = regexp_extract_all(rewritten, lit(r"\[([^\]]+)\]"))
    found = when(size(identifiers) > 0, sort_array(array_distinct(names)))
    return found.otherwise(array())


def _rule_to_regex(sequence: str) -> str:
    def of_step(step: str) -> str:
        return f"(?:<{re.escape(step.removesuffix('?'))}>){'?' * step.endswith('?')}"

    steps = sequence.split()
    return "".join(
        (
            rf"(?:(?!<title-|{of_step(following)})<[^>]*+>)*+"
            if step == "..."
            else of_step(step)
        )
        for step, following in zip(steps, [*steps[1:], ""])
    )


def _categorize_licenses(licenses: Column, catalog: LicenseCatalog) -> Column:
    category = when(size(licenses) == 0, "none")
    for name, pattern in catalog.categories.items():
        category = category.when(
            array_join(licenses, "\n").rlike(f"(?m)^(?:{pattern})$"), name
        )
    return category.otherwise("other")
