"""Tests for the daily counts stream: disk preallocation, read costs and edge-case rows."""

import re
from datetime import datetime

import pytest

from shardwright.session import session_defaults
from shardwright.sources.trees import FILE_TABLE_SCHEMA
from shardwright.streaming.arrivals import stream_table
from shardwright.streaming.tables import ArrivalReportStream
from tests import samples
from tests.model import assert_rows

NOON = datetime(2024, 3, 1, 12)


@pytest.fixture
def job(spark, tmp_path):
    return ArrivalReportStream(spark, tmp_path / "state")


@pytest.fixture
def deliver(spark, job, tmp_path):
    def append_and_run(rows):
        input_dir = tmp_path / "inbox"
        spark.createDataFrame(rows, FILE_TABLE_SCHEMA).write.parquet(
            str(input_dir), "append"
        )
        query = job.start(stream_table(spark, input_dir))
        query.awaitTermination()
        return query

    return append_and_run


def test_state_store_does_not_preallocate_disk(spark, job, deliver, monkeypatch):
    conf_key = "spark.sql.streaming.stateStore.rocksdb.allowFAllocate"
    observed_values = []
    original_run_batch = job._run_batch

    def spy_run_batch(batch_df, batch_id):
        observed_values.append(batch_df.sparkSession.conf.get(conf_key, None))
        original_run_batch(batch_df, batch_id)

    monkeypatch.setattr(job, "_run_batch", spy_run_batch)
    deliver([("a/1.jpg", "a", NOON, 0, None)])

    assert observed_values == ["false"]
    assert spark.conf.get(conf_key, None) is None


def test_new_file_costs_one_state_store_lookup(deliver):
    files = [(f"a/{n}.txt", "a", NOON, 1, b"x") for n in range(200)]
    operators = {
        op.operatorName: op for op in deliver(files).lastProgress.stateOperators
    }

    assert operators["dedupe"].customMetrics["rocksdbGetCount"] == len(files)


def test_resumes_from_state_saved_with_row_count_tracking(spark, job, deliver):
    files = [(None, None, NOON, 1, None), ("a/1.txt", None, NOON, 2, b"")]
    tracking_conf = {
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"
    }
    with session_defaults(spark, tracking_conf):
        operators = deliver(files).lastProgress.stateOperators
    deliver([*files, ("a/2.txt", None, NOON, 4, b"")])

    assert [op.numRowsTotal for op in operators] == [2, 2]
    expected = [
        (NOON.date(), "", "no_content", 1, 1),
        (NOON.date(), "", "ignored", 2, 6),
    ]
    assert_rows(job.results(), expected)


def test_batch_plan_has_one_file_scan_and_one_map_in_arrow(deliver, capsys):
    deliver(
        [("a/1.jpg", "a", NOON, 5, samples.jpeg()), ("a/2.txt", "a", NOON, 1, b"x")]
    ).explain()

    plan_nodes = re.findall("FileScan|MapInArrow", capsys.readouterr().out)
    assert plan_nodes == ["MapInArrow", "FileScan"]


def test_rows_are_partially_deduplicated_before_shuffle(spark, deliver):
    duplicates = [
        ("a/1.jpg", "a", NOON, 5, samples.jpeg()),
        ("a/2.txt", "a", NOON, 1, b"x"),
    ] * 500
    operators = deliver(duplicates).lastProgress.stateOperators

    n_dropped = sum(
        op.customMetrics.get("numDroppedDuplicateRows", 0) for op in operators
    )
    assert 0 < n_dropped < 2 * spark.sparkContext.defaultParallelism


def test_null_empty_and_duplicate_rows_are_counted_once(job, deliver):
    image, day = samples.jpeg(), NOON.date()
    rows = [
        (None, "a", NOON, 1, image),
        ("a/undated.jpg", "a", None, 2, image),
        ("unsized.JPEG", None, NOON, None, image),
        ("", "", NOON, 4, image),
        ("a/gone.txt", "a", NOON, 8, None),
        ("a/gone_empty_rgb.jpg", "a", NOON, 16, None),
        ("a/1_empty_rgb.jpg", "a", NOON, 32, image),
        ("a/gone.jpg", "a", NOON, 64, None),
        ("a/blank.jpg", "a", NOON, 0, b""),
    ]
    deliver(rows * 2)
    deliver([*rows, ("a/late.jpg", "a", None, 128, image)])

    expected = [
        (day, "a", "ok", 1, 1),
        (None, "a", "ok", 2, 130),
        (day, "", "ok", 1, None),
        (day, "", "ignored", 1, 4),
        (day, "a", "ignored", 1, 8),
        (day, "a", "excluded", 2, 48),
        (day, "a", "no_content", 1, 64),
        (day, "a", "unreadable", 1, 0),
    ]
    assert_rows(job.results(), expected)
