"""Tests that rerunning a job killed before cleanup gives the same output as a clean run."""

import os
from contextlib import contextmanager

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from shardwright import storage
from shardwright.plans import merge, pack, rewrite
from shardwright.plans.split import split_by_class
from shardwright.sinks import shards
from shardwright.storage import Publisher, publishing
from tests import plain, samples
from tests.buckets import in_bucket
from tests.samples import read_tree, write_tree

RECORDS = [samples.record(n % 3, str(n)) for n in range(30)]


@pytest.fixture
def killed(monkeypatch):
    """Return a context manager that crashes each write task mid-batch and skips cleanup."""
    open_contexts = []

    @contextmanager
    def publishing_without_cleanup(*args):
        open_contexts.append(publishing(*args))
        yield open_contexts[-1].__enter__()

    def crash_mid_batch(batches):
        for batch in batches:
            yield batch[: len(batch) // 2 + 1]
            os._exit(1)

    def write_shards_and_crash(*args):
        return shards._write_shards(*args[:-1], crash_mid_batch(args[-1]))

    @contextmanager
    def simulate_crash():
        with monkeypatch.context() as patch, pytest.raises(
            (Py4JJavaError, PySparkException)
        ):
            patch.setattr(shards, "publishing", publishing_without_cleanup)
            patch.setattr(shards, "_write_shards", write_shards_and_crash)
            yield

    return simulate_crash


@pytest.mark.parametrize("kind", ["symlink", "mount point", "prefix", "whole bucket"])
def test_resume_leaves_no_temp_files_in_or_next_to_output(
    spark, tmp_path, monkeypatch, killed, kind
):
    source = write_tree(tmp_path / "in", {"shard": samples.shard(*RECORDS)})
    target_dir = write_tree(tmp_path / "store/bucket/classes", {})
    (tmp_path / "link").symlink_to(target_dir)
    output = {
        "prefix": in_bucket("gs://bucket/classes", tmp_path / "store"),
        "whole bucket": in_bucket("gs://classes", target_dir.parent),
    }.get(kind, tmp_path / "link")
    monkeypatch.setattr(
        "os.path.ismount",
        lambda path: kind == "mount point" and path == str(target_dir),
    )

    with killed():
        split_by_class(spark, source, output)
    assert 0 < len(read_tree(target_dir)) < len(RECORDS)

    split_by_class(spark, source, output, resume=True)

    assert read_tree(tmp_path / "store") == {
        f"bucket/classes/class_{n % 3:05d}/{n // 3:05d}.tfrecord": samples.shard(record)
        for n, record in enumerate(RECORDS)
    }


@pytest.mark.parametrize(
    ("job", "arguments"),
    [
        (split_by_class, ["", 4]),
        (pack.images_to_tfrecords, [pack.PackOptions(shard_size=4)]),
        (merge.balanced_merge, [merge.MergeOptions(shard_size=4, max_count=5)]),
        (rewrite.compact_shards, [4]),
    ],
)
def test_planned_shards_are_written_to_bucket_without_temp_files(
    spark, tmp_path, monkeypatch, job, arguments
):
    class DirectWritePublisher(Publisher):
        def new_draft(self):
            raise AssertionError("a draft was begun")

    @contextmanager
    def publishing_without_temp_files(output, shared):
        yield DirectWritePublisher(output, shared)

    files = {"1/shard": samples.shard(*RECORDS)} | {
        f"{n}.jpg": samples.jpeg() for n in range(5)
    }
    monkeypatch.setattr(shards, "publishing", publishing_without_temp_files)

    source_df = spark.createDataFrame(samples.file_table(files))
    written_df = job(
        spark, source_df, in_bucket("gs://bucket/out", tmp_path), *arguments
    ).written

    shard_contents = [
        data for path, data in read_tree(tmp_path).items() if plain.is_shard(path)
    ]
    counts = [len(plain.frames(data)) for data in shard_contents]
    assert sum(counts) == written_df.count() and min(counts) < max(counts) == 4


def test_partially_written_large_shard_is_never_visible_in_bucket(
    spark, tmp_path, killed
):
    output = in_bucket("gs://bucket/out", tmp_path)
    df = spark.range(3, numPartitions=1).selectExpr(
        "'a' AS shard",
        "3L AS shard_records",
        "id AS pos",
        "binary(repeat(id, 17 << 20)) AS frame",
    )

    with killed():
        shards.write_sorted_shards(df, output)
    assert read_tree(tmp_path) == {}

    shards.write_sorted_shards(df, output)

    expected_md5 = plain.md5(
        b"".join(b"%d" % row_id * (17 << 20) for row_id in range(3))
    )
    assert {path: plain.md5(data) for path, data in read_tree(tmp_path).items()} == {
        "bucket/out/a": expected_md5
    }


def test_next_run_recovers_from_interrupted_copy(tmp_path, monkeypatch):
    def copy_partially_then_fail(source, target, size):
        target.write(source.read(2))
        raise InterruptedError

    monkeypatch.setattr("os.path.ismount", lambda path: True)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage.shutil, "copyfileobj", copy_partially_then_fail)
        with publishing(tmp_path) as publisher:
            publisher.put("a/b", b"whole")
    assert "a/b" not in read_tree(tmp_path)

    with publishing(tmp_path) as publisher:
        publisher.put("a/b", b"whole")

    assert read_tree(tmp_path) == {"a/b": b"whole"}
