"""Tests for round-tripping typed columns through Examples and for the baseline classifier."""

import numpy as np
import pytest

from shardwright.plans import baseline, exchange
from tests.model import assert_rows

SCHEMA = """id int, `image/name.full` string, raw binary, flag boolean, score double,
            words array<string>, counts array<smallint>"""
ROWS = [
    (1, "é😀", b"\xff", True, 0.25, ["a", ""], [-1, 2]),
    (2, "", b"", False, float("inf"), [], []),
    (None, None, None, None, None, None, None),
]


def test_table_round_trips_through_tfrecords(spark, tmp_path):
    invalid_row = (3, None, None, None, None, ["a", None], None)
    df = spark.createDataFrame([*ROWS, invalid_row], SCHEMA)

    result = exchange.table_to_tfrecords(df, tmp_path, ["id"], shard_size=2)

    assert result.report.counts == {"null_element": 1, "ok": 3}
    assert_rows(
        [
            row[3:]
            for row in exchange.read_typed_examples(spark, tmp_path, SCHEMA).collect()
        ],
        ROWS,
    )
    mismatched_schema_df = exchange.read_typed_examples(
        spark, tmp_path, "id string, raw string, counts bigint"
    )
    assert_rows(
        mismatched_schema_df.select("id", "raw", "counts"),
        [(None, None, -1), (None, "", None), (None, None, None)],
    )


def test_rejects_unsupported_column_type(spark, tmp_path):
    with pytest.raises(TypeError, match="day date"):
        exchange.table_to_tfrecords(
            spark.sql("SELECT DATE '2024-01-01' AS day"), tmp_path, ["day"], 1
        )


@pytest.mark.parametrize("part_values", [baseline.MODEL_PART_VALUES, 25])
def test_predicts_nearest_centroid_regardless_of_model_chunk_size(
    spark, monkeypatch, part_values
):
    monkeypatch.setattr(baseline, "MODEL_PART_VALUES", part_values)
    centroids, points = np.float32(
        np.random.default_rng(0).normal(size=(2, 20, 3))
    ).tolist()
    centroids_df = spark.createDataFrame(
        enumerate(centroids), "class_id bigint, centroid array<double>"
    )
    embeddings_df = spark.createDataFrame(
        enumerate(points), "id int, embedding array<float>"
    )

    predictions_df = baseline.predict(embeddings_df, centroids_df).select(
        "id", "predicted"
    )

    nearest_class_ids = [
        int(np.linalg.norm(np.subtract(centroids, point), axis=1).argmin())
        for point in points
    ]
    assert_rows(predictions_df, enumerate(nearest_class_ids))
