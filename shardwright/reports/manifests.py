"""Manifest-based reports: source listings, consistency checks and record lineage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, get, lit, when

from shardwright.functions.paths import is_shard, manifest_path
from shardwright.operators.joins import salted_join
from shardwright.plans.results import Report
from shardwright.scratch import materialize
from shardwright.sources.manifests import explode_manifest_sources, parse_manifests
from shardwright.sources.records import FRAME_KEY, read_frames
from shardwright.sources.trees import FileTree


def listed_sources(tree: FileTree) -> DataFrame:
    """Return each source in the valid manifests, with its occurrence count across all of them."""
    sources = explode_manifest_sources(
        Report.stored("manifests", parse_manifests(tree)).accepted
    )
    counts = sources.groupBy("source").agg(count("*").alias("times_listed"))
    return salted_join(sources, counts, ["source"], "inner").select(
        "manifest_path",
        "pos",
        "source",
        "worker_id",
        "record_file",
        "num_files",
        "times_listed",
    )


def audit_manifests(tree: FileTree) -> DataFrame:
    """Return one row per shard or orphaned manifest, with the first failed check as its status."""
    frames = tree.once(read_frames(tree.where(is_shard())).select(*FRAME_KEY, "status"))
    n_intact_expr = (
        "if(any(status = 'no_content'), NULL, count_if(status = 'intact')) AS n_intact"
    )
    shards = frames.groupBy("rel_path").agg(expr(n_intact_expr))
    manifests = parse_manifests(tree).withColumn(
        "n_listed", expr("bigint(array_size(sources))")
    )
    status_expr = """CASE WHEN rel_path IS NULL THEN 'orphan'
                     WHEN outcome IS NULL THEN 'no_manifest'
                     WHEN outcome != 'ok' THEN 'bad_manifest'
                     WHEN n_intact IS NULL THEN 'no_content'
                     WHEN n_listed != num_files THEN 'list_differs'
                     WHEN n_intact != num_files THEN 'count_differs'
                     WHEN record_file != rel_path THEN 'name_differs'
                     ELSE 'ok' END AS status"""
    pairs = shards.withColumn("manifest_path", manifest_path()).join(
        manifests, "manifest_path", "full"
    )
    return pairs.selectExpr(
        "coalesce(rel_path, manifest_path) AS rel_path",
        status_expr,
        "n_intact",
        "num_files",
        "n_listed",
    )


def trace_record_origins(tree: FileTree) -> DataFrame:
    """Trace each listed source back through any number of merges to its original file.

    A merge copies a shard's first record, so a shard path resolves to the first source in that
    shard's manifest. ``origin`` and ``hops`` are null when manifest references form a cycle.
    """
    manifests = materialize(
        parse_manifests(tree)
        .where("size(sources) > 0")
        .select("manifest_path", "sources")
    )
    first_source = get("sources", 0)
    links = manifests.select(
        col("manifest_path").alias("start"),
        first_source.alias("origin"),
        lit(1).cast("bigint").alias("hops"),
        _shard_manifest_path(first_source).alias("next"),
    )
    sources = explode_manifest_sources(manifests).withColumn(
        "start", _shard_manifest_path(col("source"))
    )
    return salted_join(sources, _resolve_link_chains(links), ["start"]).selectExpr(
        "manifest_path",
        "pos",
        "source",
        "if(next IS NULL, coalesce(origin, source), NULL) AS origin",
        "if(next IS NULL, int(coalesce(hops, 0)), NULL) AS hops",
    )


def _shard_manifest_path(path: Column) -> Column:
    return when(is_shard(path), manifest_path(path))


def _resolve_link_chains(links: DataFrame) -> DataFrame:
    """Resolve chains by pointer jumping, doubling each link's span for O(log depth) iterations.

    Each iteration resolves at least one link of every acyclic chain. Once an iteration resolves
    none, the links that still have a ``next`` lead into cycles.
    """
    resolved_dfs = [links.where("next IS NULL")]
    unresolved = links.where("next IS NOT NULL")
    while True:
        successors = reduce(DataFrame.union, resolved_dfs, unresolved).selectExpr(
            "start AS next", "struct(origin, hops, next) AS ahead"
        )
        advanced = materialize(
            salted_join(unresolved, successors, ["next"]).selectExpr(
                "start",
                "coalesce(ahead.origin, origin) AS origin",
                "hops + coalesce(ahead.hops, 0) AS hops",
                "ahead.next",
            )
        )
        resolved_dfs.append(advanced.where("next IS NULL"))
        unresolved = advanced.where("next IS NOT NULL")
        n_advanced, n_unresolved = advanced.agg(count("*"), count("next")).first()
        if n_unresolved in (0, n_advanced):
            return reduce(DataFrame.union, resolved_dfs, unresolved)
