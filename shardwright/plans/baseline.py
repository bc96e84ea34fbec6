"""Validate a balanced dataset by training a nearest-centroid classifier on its shards."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    forall,
    least,
    lit,
    pmod,
    size,
    xxhash64,
)
from pyspark.sql.types import StructType

from shardwright.functions import features as feat
from shardwright.operators import examples, sampling
from shardwright.operators.joins import salted_join
from shardwright.operators.numbering import assign_shards
from shardwright.operators.selection import filter_classes
from shardwright.plans.exchange import read_typed_examples
from shardwright.plans.merge import MergeOptions
from shardwright.scratch import materialize
from shardwright.sinks.shards import write_tfrecords
from shardwright.sources.trees import Source
from shardwright.storage import Location
from shardwright.tasks import Batches, BatchStep, map_steps

EMBEDDING_FEATURE = "image/embedding"
# A model with more values than this is split into parts that are broadcast one at a time.
MODEL_PART_VALUES = 1 << 22

_SCHEMA = "class_id bigint, embedding array<float>"
_FEATURE_NAMES = {"class_id": feat.LABEL, "embedding": EMBEDDING_FEATURE}
_MAX_DISTANCES_PER_CHUNK = 1 << 22


def extract_labelled_vectors(rows: DataFrame, dimensions: int) -> DataFrame:
    """Replace ``features`` with ``class_id`` and ``embedding``, keeping rows where both are valid."""
    vectors = examples.extract_label(rows).withColumn(
        "embedding", feat.find(EMBEDDING_FEATURE)["float_list"]
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return vectors.where((size("embedding") == dimensions) & is_finite).drop("features")


def write_balanced_vectors(
    vectors: DataFrame, key: str, output: Location, options: MergeOptions
) -> DataFrame:
    """Write a class-balanced sample as shuffled shards whose manifests list ``key``."""
    catalog = filter_classes(vectors.select(key, "class_id"), options.class_filter)
    quota = options.quota_for(catalog)
    samples = sampling.balance_classes(catalog, [key], quota, options.seed)
    ordered = sampling.interleave_classes(samples, options.seed, quota=quota)
    assignments = assign_shards(ordered, "seq", options.shard_size, options.prefix)

    features = examples.features_from_columns(
        StructType.fromDDL(_SCHEMA), _FEATURE_NAMES
    )
    source = col(key).cast("string").alias("source")
    records = examples.encode_examples(
        vectors.select(key, source, features.alias("features"))
    )
    return write_tfrecords(
        salted_join(assignments, records, [key], "inner", quota), output
    )


def fit_centroids(spark: SparkSession, shards: Source, dimensions: int) -> DataFrame:
    """Compute ``centroid``, the mean embedding of each class in a shard tree."""
    records = read_typed_examples(spark, shards, _SCHEMA, _FEATURE_NAMES)
    means = [expr(f"avg(embedding[{dim}])") for dim in range(dimensions)]
    valid_records = records.where(
        f"class_id IS NOT NULL AND size(embedding) = {dimensions}"
    )
    return materialize(
        valid_records.groupBy("class_id").agg(array(*means).alias("centroid"))
    )


def predict(vectors: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add ``predicted``, the class whose centroid is nearest to ``embedding``, or null if none."""
    n_model_values = centroids.agg(F.sum(size("centroid"))).first()[0] or 0
    n_parts = math.ceil(n_model_values / MODEL_PART_VALUES)
    predictions = vectors.selectExpr(
        "*", "bigint(NULL) AS predicted", "double('Infinity') AS distance"
    )
    for part_idx in range(n_parts):
        model_part = centroids.where(
            pmod(xxhash64("class_id"), lit(n_parts)) == part_idx
        ).toArrow()
        if model_part.num_rows:
            model = vectors.sparkSession.sparkContext.broadcast(
                model_part.sort_by("class_id")
            )
            predictions = materialize(_update_nearest_centroid(predictions, model))
            model.destroy()
    return predictions.drop("distance")


def _update_nearest_centroid(predictions: DataFrame, model: Broadcast) -> DataFrame:
    def find_nearest(batches: Batches):
        class_ids = model.value["class_id"].to_numpy()
        centroids = _to_matrix(model.value["centroid"])
        squared_norms = (centroids**2).sum(axis=1)
        chunk_size = max(1, _MAX_DISTANCES_PER_CHUNK // len(centroids))
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                # Squared distances, omitting the row's squared norm, which is constant across classes.
                distances = (
                    squared_norms - 2 * _to_matrix(chunk["embedding"]) @ centroids.T
                )
                yield chunk, [
                    class_ids[distances.argmin(axis=1)],
                    distances.min(axis=1),
                ]

    scored = map_steps(
        predictions, BatchStep(find_nearest, "rival bigint, rival_distance double")
    )
    updates = {
        "predicted": expr("if(rival_distance < distance, rival, predicted)"),
        "distance": least("rival_distance", "distance"),
    }
    return scored.withColumns(updates).drop("rival", "rival_distance")


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.stack(list_array.to_numpy(zero_copy_only=False)).astype(np.float64)
