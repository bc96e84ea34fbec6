"""Scan for secrets and classify each candidate by how widely it occurs in the corpus.

A value shared by many owners was probably copied from documentation. A random-looking value with a
single owner, in any number of repositories, is probably a live credential. Candidates are counted
by hash, so no plaintext secret is ever shuffled, stored or returned.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shardwright.llm.batches import map_arrow_batches, text_or_empty
from shardwright.llm.skew import skew_join
from shardwright.scratch import materialize


class SecretPattern(NamedTuple):
    """A regex that detects one kind of secret.

    The value is the last capture group, or the whole match if there are no groups, and must have at
    least ``min_length`` characters. Matches of a ``certain`` pattern are always reported; others
    are reported only if classified as live.
    """

    name: str
    pattern: str
    min_length: int
    certain: bool


# Assignments to credential-like names, cloud access keys, long hex strings, tokens with known
# vendor prefixes, passwords in URLs, and any other long run of key characters.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        12,
        True,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", 18, True),
    SecretPattern("hex", r"[0-9a-f]{16,}", 16, True),
    SecretPattern(
        "vendor",
        r"\b(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]+",
        20,
        False,
    ),
    SecretPattern("url", r"://[^\s/:@]+:([^\s/@]+)@", 8, False),
    SecretPattern("opaque", r"[A-Za-z0-9+_-]{24,}={0,2}", 24, False),
)
MIN_ENTROPY_BITS = 2.5

# Common placeholders used instead of a real secret.
_PLACEHOLDER_PATTERN = re.compile(
    r"example|sample|dummy|placeholder|change_?me|your|redacted|xxxx|123456|abcdef",
    re.IGNORECASE,
)
_OWNERSHIP_COLUMNS = ("doc_id", "repository", "owner")


def find_secrets(
    docs: DataFrame,
    repository: str = "repository",
    owner: str = "owner",
    example_owners: int = 3,
    example_repositories: int = 5,
) -> DataFrame:
    """Return one row per secret, with ``doc_id``, ``kind``, ``start``, ``end`` and ``verdict``.

    Each pattern yields its leftmost non-overlapping matches in ``text``. Offsets are in code points
    and span the whole match, end exclusive. ``value_hash`` identifies the value, and
    ``n_repositories`` and ``n_owners`` count where it occurs, using the columns named by
    ``repository`` and ``owner``. The verdict is:

    - ``example``: at least ``example_owners`` owners and ``example_repositories`` repositories;
    - ``placeholder``: otherwise, if the value does not look random;
    - ``live``: otherwise, if it has one owner; and ``shared`` for the rest.

    Null and empty texts produce no rows. All null owners count as one owner, and an owner's null
    repositories count as one repository. Duplicate rows count once. Other columns are ignored. Long
    texts are scanned in full, and empty input gives empty output.
    """
    ownership = xxhash64(owner, repository).alias("repository"), xxhash64(owner).alias(
        "owner"
    )
    texts = docs.select(col("doc_id").cast("long"), *ownership, text_or_empty())
    schema = (
        "doc_id long, repository long, owner long, "
        "kind string, start long, end long, value_hash string, looks_random boolean"
    )
    candidates = materialize(
        map_arrow_batches(texts, "text", _candidates, schema).distinct()
    )
    value_stats = materialize(
        candidates.groupBy("value_hash", "owner", "repository")
        .count()
        .groupBy("value_hash", "owner")
        .agg(F.count("*").alias("n_repositories"), F.sum("count").alias("uses"))
        .groupBy("value_hash")
        .agg(
            F.sum("n_repositories").alias("n_repositories"),
            F.count("*").alias("n_owners"),
            F.sum("uses").alias("uses"),
        )
    )
    n_owners = col("n_owners")
    n_repos = col("n_repositories")
    verdict = (
        when(
            (n_owners >= example_owners) & (n_repos >= example_repositories), "example"
        )
        .when(~col("looks_random"), "placeholder")
        .when(n_owners == 1, "live")
        .otherwise("shared")
    )
    key_counts = value_stats.select("value_hash", "uses")
    return (
        skew_join(candidates, value_stats.drop("uses"), "value_hash", key_counts)
        .withColumn("verdict", verdict)
        .where(
            col("kind").isin([p.name for p in SECRET_PATTERNS if p.certain])
            | (verdict == "live")
        )
        .select(
            "doc_id", "kind", "start", "end", "verdict", "value_hash", n_repos, n_owners
        )
    )


def secrets_by_document(docs: DataFrame, **options) -> DataFrame:
    """Return one row per distinct ``doc_id``, including null, with its ``secrets`` array.

    Secrets are sorted by start offset, then pattern order. A document with no secrets gets an empty
    array. ``options`` are passed to :func:`find_secrets`.
    """
    rank = array_position(lit([p.name for p in SECRET_PATTERNS]), col("kind")).alias(
        "rank"
    )
    sorted_secrets = sort_array(
        collect_set(struct("start", rank, "end", "kind", "verdict"))
    )
    doc_secrets = (
        find_secrets(docs, **options)
        .groupBy(col("doc_id").alias("holder"))
        .agg(
            transform(sorted_secrets, lambda secret: secret.dropFields("rank")).alias(
                "secrets"
            )
        )
    )
    return (
        docs.select("doc_id")
        .distinct()
        .join(doc_secrets, col("doc_id").eqNullSafe(col("holder")), "left")
        .select("doc_id", coalesce("secrets", array()).alias("secrets"))
    )


def _candidates(piece: pa.RecordBatch) -> list:
    rows, *match_columns = list(zip(*_iter_secret_matches(piece["text"]))) or [()] * 6
    return [
        *piece.select(_OWNERSHIP_COLUMNS).take(pa.array(rows, pa.int64())).columns,
        *match_columns,
    ]


def _iter_secret_matches(texts: pa.Array) -> Iterator[tuple]:
    for rule in SECRET_PATTERNS:
        regex = re.compile(rule.pattern, re.ASCII)
        # Prefilter with Arrow's linear-time matcher; only the few matching texts need offsets.
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, rule.pattern)
        ).tolist():
            for match in regex.finditer(texts[row].as_py()):
                value = match[regex.groups]
                if len(value) < rule.min_length:
                    continue
                is_random = _has_high_entropy(value)
                if (
                    rule.certain
                    or is_random
                    and (rule.name != "opaque" or _is_mixed_case(value))
                ):
                    digest = hashlib.sha256(value.encode()).hexdigest()[:32]
                    yield row, rule.name, *match.span(), digest, is_random


def _is_mixed_case(value: str) -> bool:
    return value.lower() != value != value.upper()


def _has_high_entropy(value: str) -> bool:
    if _PLACEHOLDER_PATTERN.search(value) or not (
        re.search(r"\d", value) and re.search(r"\D", value)
    ):
        return False
    probabilities = [count / len(value) for count in Counter(value).values()]
    return -sum(p * math.log2(p) for p in probabilities) >= MIN_ENTROPY_BITS
