"""Queries on Examples and vectors stored in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col

from shardwright.functions import features as feat
from shardwright.functions.paths import build_class_file_path
from shardwright.operators import examples, numbering, sampling
from shardwright.plans import baseline, exchange
from shardwright.queries.merging import TRAINING_MERGE_OPTIONS
from shardwright.queries.tables import SHARD_SIZE, load_table, resolve_output_folder
from shardwright.scratch import materialize
from shardwright.storage import Location

EMBEDDING_DIMENSIONS = 12


def _load_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Load example and class IDs, materialized so the wide table is scanned only once."""
    labelled = examples.extract_label(load_table(spark, tables, "example_rows"))
    return materialize(labelled.select("example_id", "class_id"))


def encode_examples(spark: SparkSession, tables: str) -> DataFrame:
    """Serialize each row's features as an Example. Rows without features yield an empty record."""
    features = coalesce("features", array().cast(feat.FEATURES_TYPE))
    example_rows = load_table(spark, tables, "example_rows").withColumn(
        "features", features
    )
    return examples.encode_examples(
        example_rows.withColumn("n_features", feat.count_distinct_names())
    ).selectExpr(
        "example_id",
        "n_features",
        "bigint(octet_length(record)) AS record_length",
        "record",
    )


def number_within_class(spark: SparkSession, tables: str) -> DataFrame:
    """Number labelled rows consecutively per class in ID order and add their split output paths."""
    numbered = numbering.number_within_class(
        _load_labels(spark, tables), ["example_id"]
    )
    out_path = build_class_file_path("class_id", "class_idx").alias("out_path")
    return numbered.select("example_id", "class_id", "class_idx", out_path)


CLASS_NUMBERS_SQL = """
WITH labelled AS (
    SELECT example_id,
           [f FOR f IN features IF f.name = 'image/class/label'][-1].int64_list[1] AS class_id
    FROM example_rows
)
SELECT example_id, class_id,
       row_number() OVER (PARTITION BY class_id ORDER BY example_id) - 1 AS class_idx,
       printf('class_%05d/%05d.tfrecord', class_id, class_idx) AS out_path
FROM labelled
WHERE class_id IS NOT NULL
"""


def balance_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Resample each class of labelled rows to the median class size. Return one row per sample."""
    labels = _load_labels(spark, tables)
    samples = sampling.balance_classes(
        labels, ["example_id"], sampling.median_class_size(labels)
    )
    return samples.select("class_id", "draw_idx", "class_size", "epoch", "example_id")


def interleave_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Randomly interleave classes for training, preserving ID order within each class."""
    samples = numbering.number_rows(
        _load_labels(spark, tables), "draw_idx", ["example_id"], ["class_id"]
    )
    assignments = numbering.assign_shards(
        sampling.interleave_classes(samples), "seq", SHARD_SIZE
    )
    return assignments.select(
        "example_id", "class_id", "draw_idx", "seq", "shard_id", "pos"
    )


def table_to_tfrecords(
    spark: SparkSession, tables: str, output: Location | None = None
) -> DataFrame:
    """Export the labelled vectors as shards in ID order and read them back with the same schema."""
    output = resolve_output_folder(spark, output)
    vectors = load_table(spark, tables, "embeddings")
    feature_names = {"label": feat.LABEL}
    exchange.table_to_tfrecords(
        vectors, output, ["vec_id"], SHARD_SIZE, "vec-", feature_names
    )
    return exchange.read_typed_examples(
        spark, output, vectors.schema, feature_names
    ).selectExpr(
        "vec_id",
        "bigint(label) AS label",
        "embedding",
        "rel_path AS shard",
        "record_idx AS pos",
    )


def train_on_balanced_examples(
    spark: SparkSession, tables: str, output: Location | None = None
) -> DataFrame:
    """Train on balanced shards built from 80% of the rows and predict on the 20% holdout set."""
    output = resolve_output_folder(spark, output)
    example_rows = load_table(spark, tables, "example_rows")
    vectors = materialize(
        baseline.extract_labelled_vectors(example_rows, EMBEDDING_DIMENSIONS)
    )
    is_holdout = col("example_id") % 5 == 0
    baseline.write_balanced_vectors(
        vectors.where(~is_holdout), "example_id", output, TRAINING_MERGE_OPTIONS
    )
    centroids = baseline.fit_centroids(spark, output, EMBEDDING_DIMENSIONS)
    predictions = baseline.predict(vectors.where(is_holdout), centroids)
    return predictions.select("example_id", "class_id", "predicted")
