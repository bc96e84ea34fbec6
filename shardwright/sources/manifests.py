"""Manifests as a table, parsed with built-in functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    posexplode,
    regexp_extract,
    size,
    split,
    when,
)

from shardwright.formats.manifest import HEADER_TEMPLATE, HEADER_LINE_COUNT
from shardwright.functions.features import try_decode_utf8
from shardwright.functions.paths import is_manifest
from shardwright.sources.trees import FileTree

_NUMBER_PATTERN = "([0-9]{1,18})"
_HEADER_PATTERN = r"\A" + HEADER_TEMPLATE.format(
    worker_id=_NUMBER_PATTERN, record_file=r"([^\n]*)", num_files=_NUMBER_PATTERN
)


def parse_manifests(tree: FileTree) -> DataFrame:
    """One row per manifest in the tree.

    ``outcome`` is ``no_content``, ``malformed`` or ``ok``. Only the last has ``worker_id``,
    ``record_file`` and ``num_files`` as stated, and ``sources``: the finished lines that follow.
    """
    files = tree.once(tree.where(is_manifest()).read().select("rel_path", "content"))
    text = try_decode_utf8(col("content"))
    checked = files.withColumn("text", when(text.rlike(_HEADER_PATTERN), text))
    lines = split("text", "\n")
    return checked.select(
        col("rel_path").alias("manifest_path"),
        expr(
            "if(content IS NULL, 'no_content', if(text IS NULL, 'malformed', 'ok')) AS outcome"
        ),
        regexp_extract("text", _HEADER_PATTERN, 1).cast("bigint").alias("worker_id"),
        regexp_extract("text", _HEADER_PATTERN, 2).alias("record_file"),
        regexp_extract("text", _HEADER_PATTERN, 3).cast("bigint").alias("num_files"),
        F.slice(
            lines, HEADER_LINE_COUNT + 1, size(lines) - (HEADER_LINE_COUNT + 1)
        ).alias("sources"),
    )


def explode_manifest_sources(manifests: DataFrame) -> DataFrame:
    """One row per listed ``source``, at place ``pos`` of its manifest."""
    listed = manifests.select("*", posexplode("sources").alias("pos", "source"))
    return listed.withColumn("pos", expr("bigint(pos)")).drop("sources", "outcome")
