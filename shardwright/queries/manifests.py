"""Queries on the manifests of the shard tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shardwright.plans import rewrite
from shardwright.queries.tables import load_tree, resolve_output_folder
from shardwright.reports import manifests
from shardwright.sources.trees import read_files, repartition_evenly
from shardwright.storage import Location


def read_manifests(spark: SparkSession, tables: str) -> DataFrame:
    """Return the shard and position of each source file listed in a well-formed manifest."""
    return manifests.listed_sources(load_tree(spark, tables, "shard_files"))


LISTED_SOURCES_SQL = r"""
WITH texts AS (
    SELECT DISTINCT rel_path, try(decode(content)) AS text
    FROM shard_files
    WHERE rel_path LIKE '%.metadata'
), well_formed AS (
    SELECT rel_path, string_split(text, chr(10)) AS lines
    FROM texts
    WHERE regexp_matches(text, '^# Generated meta-data file\nWorker ID: {5}[0-9]{1,18}\n'
        || 'Record File: {3}[^\n]*\nNum Files: {5}[0-9]{1,18}\nFile List:\n')
), listed AS (
    SELECT rel_path AS manifest_path,
           unnest(range(len(lines) - 6)) AS pos,
           unnest(lines[6:-2]) AS source,
           lines[2][16:]::BIGINT AS worker_id,
           lines[3][16:] AS record_file,
           lines[4][16:]::BIGINT AS num_files
    FROM well_formed
)
SELECT *, count(*) OVER (PARTITION BY source) AS times_listed FROM listed
"""


def trace_record_origins(spark: SparkSession, tables: str) -> DataFrame:
    """Trace each listed record's lineage to its original file, across any number of merges."""
    return manifests.trace_record_origins(load_tree(spark, tables, "shard_files"))


RECORD_ORIGINS_SQL = rf"""
WITH RECURSIVE listed_sources AS ({LISTED_SOURCES_SQL}), steps AS (
    SELECT DISTINCT path.source AS path, head.source AS leads_to
    FROM listed_sources path JOIN listed_sources head
      ON head.manifest_path = regexp_replace(path.source, '\.[^./]*$', '') || '.metadata'
    WHERE head.pos = 0 AND lower(regexp_extract(path.source, '\.[^./]*$')) IN ('', '.tfrecord')
), walks AS (
    SELECT DISTINCT source, source AS reached, [source] AS seen FROM listed_sources
    UNION ALL
    SELECT source, leads_to, list_append(seen, leads_to)
    FROM walks JOIN steps ON path = reached
    WHERE NOT list_contains(seen, leads_to)
), ends AS (
    SELECT source, reached AS origin, (len(seen) - 1)::INTEGER AS hops
    FROM walks ANTI JOIN steps ON path = reached
)
SELECT manifest_path, pos, source, origin, hops FROM listed_sources LEFT JOIN ends USING (source)
"""


def audit_manifests(spark: SparkSession, tables: str) -> DataFrame:
    """Find missing, orphaned or inconsistent shards and manifests from interruptions or reruns."""
    return manifests.audit_manifests(load_tree(spark, tables, "shard_files"))


def restore_manifests(
    spark: SparkSession, tables: str, output: Location | None = None
) -> DataFrame:
    """Write manifests for shards that lack a valid one. Return each manifest with its text."""
    output = resolve_output_folder(spark, output)
    tree = load_tree(spark, tables, "shard_files")
    written = rewrite.restore_manifests(spark, tree, output).written
    manifest_texts = read_files(
        repartition_evenly(written), output, "manifest_path", "manifest_text"
    )
    return manifest_texts.withColumn(
        "manifest_text", col("manifest_text").cast("string")
    )
