"""Queries that profile class directories and merge them into balanced shards."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, md5

from shardwright.functions import features as feat
from shardwright.plans import chain, exchange, merge, run_tables
from shardwright.plans.results import JobResult
from shardwright.queries.tables import (
    SHARD_SIZE,
    load_table,
    load_tree,
    resolve_output_folder,
)
from shardwright.reports import classes
from shardwright.reports.runs import class_filter_coverage, merge_forecast
from shardwright.sources.records import read_written_features, read_frames_at, record_in
from shardwright.sources.trees import read_files, repartition_evenly
from shardwright.storage import Location

TRAINING_MERGE_OPTIONS = merge.MergeOptions(prefix="train-", shard_size=SHARD_SIZE)

_DRAW_COLUMNS = ("class_id", "draw_idx", "class_size")


def _summarize_draws(result: JobResult, output: Location) -> DataFrame:
    """Return written samples with their ``record_md5``, plus skipped samples with a null hash."""
    frames = read_frames_at(result.written, output, "shard", "shard_offset")
    written = frames.withColumn("record_md5", md5(record_in("frame")))
    return written.unionByName(result.report.skipped, allowMissingColumns=True)


def _merged(
    spark: SparkSession,
    tables: str,
    output: Location | None,
    options: merge.MergeOptions,
) -> DataFrame:
    output = resolve_output_folder(spark, output)
    result = merge.balanced_merge(
        spark, load_tree(spark, tables, "class_files"), output, options
    )
    return _summarize_draws(result, output).select(
        *_DRAW_COLUMNS, "epoch", "rel_path", "seq", "record_md5", "shard", "pos"
    )


def balanced_merge(
    spark: SparkSession, tables: str, output: Location | None = None
) -> DataFrame:
    """Merge 1000 samples per class directory into shuffled shards. Return one row per sample."""
    return _merged(spark, tables, output, TRAINING_MERGE_OPTIONS)


def balanced_merge_selected_classes(
    spark: SparkSession, tables: str, output: Location | None = None
) -> DataFrame:
    """Merge 12 selected classes, oversampling each to the file count of the largest."""
    options = replace(
        TRAINING_MERGE_OPTIONS,
        class_filter="0-5,-7,12,1000-1003",
        prefix="full-",
        max_count=None,
    )
    return _merged(spark, tables, output, options)


def merge_all_runs(
    spark: SparkSession, tables: str, output: Location | None = None
) -> DataFrame:
    """Execute all merge runs. Return one row per run and sample."""
    output = resolve_output_folder(spark, output)
    runs = load_table(spark, tables, "merge_runs")
    class_tree = load_tree(spark, tables, "class_files")
    samples = _summarize_draws(
        run_tables.merge_all_runs(spark, class_tree, output, runs), output
    )
    shard = run_tables.run_relative_shard().alias("shard")
    return samples.select(
        "run_id", *_DRAW_COLUMNS, "rel_path", "record_md5", shard, "pos"
    )


def rebalance_shards(
    spark: SparkSession, tables: str, output: Location | None = None
) -> DataFrame:
    """Sample 1000 records per class directly from the shard tree. Return one row per sample."""
    output = resolve_output_folder(spark, output)
    shard_tree = load_tree(spark, tables, "shard_files")
    written = merge.rebalance_shards(
        spark, shard_tree, output, TRAINING_MERGE_OPTIONS
    ).written
    image_md5 = md5(feat.get_bytes_value(feat.IMAGE)).alias("image_md5")
    return read_written_features(written, output, [feat.IMAGE]).select(
        *_DRAW_COLUMNS, "rel_path", "record_idx", image_md5, "seq", "shard", "pos"
    )


def hdr_to_balanced_shards(
    spark: SparkSession, tables: str, output: Location | None = None
) -> DataFrame:
    """Run all four jobs on the HDR tree using the pack runs' labels. Return one row per sample."""
    output = resolve_output_folder(spark, output)
    hdr_tree = load_tree(spark, tables, "hdr_files")
    labels = run_tables.folder_labels(load_table(spark, tables, "pack_runs"))
    result = chain.hdr_to_balanced_shards(
        spark,
        hdr_tree,
        output / "shards",
        labels,
        output / "work",
        TRAINING_MERGE_OPTIONS,
    )
    records = read_written_features(
        result.written, output / "shards", [feat.FILENAME, feat.WIDTH, feat.HEIGHT]
    )
    return records.select(
        *_DRAW_COLUMNS,
        feat.get_text_value(feat.FILENAME).alias("filename"),
        feat.get_int64_value(feat.WIDTH).cast("int").alias("width"),
        feat.get_int64_value(feat.HEIGHT).cast("int").alias("height"),
        "shard",
        "pos",
    )


def replay_merge_manifests(
    spark: SparkSession, tables: str, output: Location | None = None
) -> DataFrame:
    """Rebuild merged shards and compare them with the originals. Return one row per shard."""
    output = resolve_output_folder(spark, output)
    tree = load_tree(spark, tables, "shard_files")
    samples = merge.replay_merges(spark, tree, output).report.outcomes
    shard_counts = samples.groupBy("shard").agg(
        expr("count_if(outcome = 'ok') AS n_records"),
        expr("count_if(outcome != 'ok') AS n_lost"),
    )
    original_shards = tree.narrow_to(samples.select(col("shard").alias("rel_path")))
    stored_checksums = tree.once(
        original_shards.read().selectExpr(
            "rel_path AS shard", "md5(content) AS stored_md5"
        )
    )
    status_expr = """CASE WHEN n_lost > 0 THEN 'incomplete' WHEN stored_md5 IS NULL THEN 'recovered'
                     WHEN stored_md5 = file_md5 THEN 'identical' ELSE 'differs' END AS status"""
    return (
        read_files(repartition_evenly(shard_counts), output, "shard", "content")
        .selectExpr(
            *shard_counts.columns, "if(n_records > 0, md5(content), NULL) AS file_md5"
        )
        .join(stored_checksums, "shard", "left")
        .selectExpr(*shard_counts.columns, "file_md5", status_expr)
    )


def class_dirs_to_table(
    spark: SparkSession, tables: str, output: Location | None = None
) -> DataFrame:
    """Save the first record of each class file to a single table. Return one row per class file."""
    output = resolve_output_folder(spark, output)
    class_tree = load_tree(spark, tables, "class_files")
    return exchange.class_dirs_to_table(spark, class_tree, output).written.selectExpr(
        "rel_path",
        "class_id",
        "status",
        "bigint(octet_length(record)) AS record_length",
        "md5(record) AS record_md5",
    )


def audit_class_dirs(spark: SparkSession, tables: str) -> DataFrame:
    """Audit each class for files that would cause skipped samples, wrong labels or lost records."""
    return classes.audit_class_dirs(load_tree(spark, tables, "class_files"))


def approx_record_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the record size distribution per class, to help choose a shard size."""
    return classes.record_sizes(load_tree(spark, tables, "class_files"))


def class_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Report each class's size and how much the default quota would over- or undersample it."""
    return classes.class_inventory(load_tree(spark, tables, "class_files"))


def filter_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Report whether each merge run's class filter is valid and what it would select."""
    class_tree = load_tree(spark, tables, "class_files")
    return class_filter_coverage(load_table(spark, tables, "merge_runs"), class_tree)


def forecast_merge_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of records, bytes and shards each merge run would write."""
    class_tree = load_tree(spark, tables, "class_files")
    return merge_forecast(load_table(spark, tables, "merge_runs"), class_tree)


def class_numbering_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find numbering gaps in each class directory, left by interrupted splits or lost files."""
    return classes.numbering_gaps(load_tree(spark, tables, "class_files"))


NUMBERING_GAPS_SQL = r"""
WITH files AS (
    SELECT DISTINCT split_part(rel_path, '/', 1) AS folder,
           try_cast(regexp_extract(rel_path, '^(class_)?([+-]?[0-9]+)/', 2) AS BIGINT) AS class_id,
           try_cast(regexp_extract(rel_path, '^[^/]+/([0-9]{1,18})(\.[^./]*)?$', 1) AS BIGINT) AS n
    FROM class_files
    WHERE class_id IS NOT NULL AND n IS NOT NULL
)
SELECT folder, class_id,
       lag(n, 1, -1) OVER (PARTITION BY folder ORDER BY n) + 1 AS first_missing,
       n - 1 AS last_missing,
       n - first_missing AS n_missing
FROM files
QUALIFY n_missing > 0
"""

_CLASS_CATALOG_SQL = """
SELECT DISTINCT rel_path, size_bytes,
       try_cast(regexp_extract(rel_path, '^(?:class_)?([+-]?[0-9]+)/[^/]+$', 1) AS INTEGER)::BIGINT
           AS class_id
FROM class_files
WHERE class_id IS NOT NULL
"""

CLASS_INVENTORY_SQL = f"""
SELECT class_id,
       count(*) AS n_files,
       count(DISTINCT split_part(rel_path, '/', 1)) AS n_folders,
       sum(size_bytes)::BIGINT AS total_bytes,
       1000 // count(*) AS draws_each,
       1000 % count(*) AS n_extra,
       greatest(count(*) - 1000, 0) AS n_unused
FROM ({_CLASS_CATALOG_SQL})
GROUP BY class_id
"""

CLASS_FILTER_COVERAGE_SQL = rf"""
WITH pieces AS (
    SELECT run_id, unnest(string_split(class_filter, ',')) AS piece FROM merge_runs
), ranges AS (
    SELECT run_id,
           regexp_extract(piece, '^[+-]?[0-9]+$') AS single,
           try_cast(single || regexp_extract(piece, '^(\+?[0-9]+)-\+?[0-9]+$', 1) AS INT) AS low,
           try_cast(single || regexp_extract(piece, '^\+?[0-9]+-(\+?[0-9]+)$', 1) AS INT) AS high
    FROM pieces
    WHERE piece != ''
), runs AS (
    SELECT run_id,
           run_id NOT IN (SELECT run_id FROM ranges WHERE low IS NULL OR high IS NULL) AS valid,
           run_id NOT IN (SELECT run_id FROM ranges WHERE low <= high) AS keeps_all
    FROM merge_runs
), named AS (
    SELECT run_id, low, high FROM ranges
    UNION ALL
    SELECT run_id, -2147483648, 2147483647 FROM runs WHERE keeps_all
), kept AS (
    SELECT DISTINCT run_id, class_id, rel_path
    FROM named JOIN ({_CLASS_CATALOG_SQL}) ON class_id BETWEEN low AND high
    WHERE run_id IN (SELECT run_id FROM runs WHERE valid)
)
SELECT run_id, valid,
       CASE WHEN valid THEN count(DISTINCT class_id) END AS n_classes,
       CASE WHEN valid THEN count(rel_path) END AS n_files,
       min(class_id) AS min_class,
       max(class_id) AS max_class
FROM runs LEFT JOIN kept USING (run_id)
GROUP BY run_id, valid
"""
