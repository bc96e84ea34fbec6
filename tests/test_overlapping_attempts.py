"""Concurrent or killed task attempts writing the same file never leave it truncated."""

import errno
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path
from threading import Event

import pytest
from pyarrow import fs

from shardwright import storage
from shardwright.sinks.files import write_files
from shardwright.sinks.shards import write_manifests, write_tfrecords
from shardwright.storage import Folder, publishing
from tests import plain
from tests.buckets import in_bucket
from tests.samples import read_tree

FULL_CONTENT = bytes(range(250)) * 4

STALLED_WRITER_SCRIPT = """
import os, sys
from shardwright import storage

def stall(source, target, size):
    target.write(source.read(2000))
    target.flush()
    print(flush=True)
    sys.stdin.read()

os.path.ismount, storage.shutil.copyfileobj = lambda path: True, stall
with storage.publishing(sys.argv[1]) as publisher:
    publisher.put("a/b", b"other bytes " * 1000)
"""

FAILING_UPLOADER_SCRIPT = """
import sys
from shardwright.storage import publishing
from tests.buckets import in_bucket

bucket = in_bucket("gs://bucket", sys.argv[1])
with publishing(bucket / "out", bucket / "scratch") as publisher:
    publisher.put("old", b"whole")
    with publisher.creating("old") as stream:
        stream.write(b"cut")
        sys.exit(3)
"""


@pytest.fixture(params=["mount point", "no locks", "server root"])
def root(request, tmp_path, monkeypatch) -> Folder:
    """An output folder that cannot have a sibling staging directory."""

    def failing_flock(*_):
        raise OSError(errno.ENOLCK, "no locks here")

    def connect(uri):
        return fs.LocalFileSystem(), uri.replace("hdfs://server", str(tmp_path))

    monkeypatch.setattr("os.path.ismount", lambda path: True)
    if request.param == "no locks":
        monkeypatch.setattr(storage.fcntl, "flock", failing_flock)
    if request.param == "server root":
        return Folder("hdfs://server", connect)
    return Folder(tmp_path)


def make_interrupted_copy(n_bytes):
    def interrupted_copy(source, target, size):
        target.write(source.read(n_bytes))
        target.flush()
        raise InterruptedError

    return interrupted_copy


def publish_with_retry(publisher):
    """Publish the file, retrying once as Spark would retry a failed task."""
    try:
        publisher.put("a/b", FULL_CONTENT)
    except FileNotFoundError:
        publisher.put("a/b", FULL_CONTENT)


@pytest.mark.parametrize("first_done", [0, 400, len(FULL_CONTENT)])
@pytest.mark.parametrize("second_done", [0, 700, None])
def test_write_is_atomic_when_overlapping_attempt_fails_or_finishes_first(
    root, tmp_path, monkeypatch, first_done, second_done
):
    original_copy = storage.shutil.copyfileobj

    def copy_with_overlap(source, target, size):
        target.write(source.read(first_done))
        target.flush()
        second_copy = (
            original_copy if second_done is None else make_interrupted_copy(second_done)
        )
        monkeypatch.setattr(storage.shutil, "copyfileobj", second_copy)
        try:
            publisher.put("a/b", FULL_CONTENT)
        except InterruptedError:
            assert root.read("a/b") is None
        else:
            assert root.read("a/b") == FULL_CONTENT
        monkeypatch.setattr(storage.shutil, "copyfileobj", original_copy)
        original_copy(source, target, size)

    with publishing(root) as publisher:
        monkeypatch.setattr(storage.shutil, "copyfileobj", copy_with_overlap)
        publish_with_retry(publisher)

    assert read_tree(tmp_path) == {"a/b": FULL_CONTENT}
    assert [path.name for path in tmp_path.iterdir()] == ["a"]


def test_file_stays_intact_when_first_attempt_fails_after_second_commits(
    root, tmp_path, monkeypatch
):
    original_copy = storage.shutil.copyfileobj

    def fail_after_second_attempt(source, target, size):
        monkeypatch.setattr(storage.shutil, "copyfileobj", original_copy)
        publisher.put("a/b", FULL_CONTENT)
        make_interrupted_copy(400)(source, target, size)

    with publishing(root) as publisher, pytest.raises(InterruptedError):
        monkeypatch.setattr(storage.shutil, "copyfileobj", fail_after_second_attempt)
        publisher.put("a/b", FULL_CONTENT)

    assert read_tree(tmp_path) == {"a/b": FULL_CONTENT}


@pytest.mark.parametrize("locks_reach_others", [True, False])
def test_slow_attempt_does_not_publish_partial_write_of_third_attempt(
    root, monkeypatch, locks_reach_others
):
    original_copy = storage.shutil.copyfileobj
    started_event = Event()
    stop_event = Event()
    if not locks_reach_others:
        monkeypatch.setattr(storage.fcntl, "flock", lambda *_: None)

    def stalled_copy(source, target, size):
        target.write(source.read(400))
        target.flush()
        started_event.set()
        stop_event.wait(10)
        raise InterruptedError

    def slow_copy(source, target, size):
        monkeypatch.setattr(storage.shutil, "copyfileobj", original_copy)
        publisher.put("a/b", FULL_CONTENT)
        monkeypatch.setattr(storage.shutil, "copyfileobj", stalled_copy)
        pool.submit(publisher.put, "a/b", FULL_CONTENT)
        assert started_event.wait(10)
        original_copy(source, target, size)

    with publishing(root) as publisher, ThreadPoolExecutor(1) as pool:
        monkeypatch.setattr(storage.shutil, "copyfileobj", slow_copy)
        with suppress(FileNotFoundError):
            publisher.put("a/b", FULL_CONTENT)
        stop_event.set()

    assert root.read("a/b") == FULL_CONTENT


def test_stalled_writer_does_not_block_and_its_temp_file_is_reclaimed(
    tmp_path, monkeypatch
):
    monkeypatch.setattr("os.path.ismount", lambda path: True)
    command = [sys.executable, "-c", STALLED_WRITER_SCRIPT, str(tmp_path)]
    pipes = {"stdin": subprocess.PIPE, "stdout": subprocess.PIPE}

    with subprocess.Popen(
        command, cwd=Path(storage.__file__).parents[1], **pipes
    ) as process:
        process.stdout.readline()
        with publishing(tmp_path) as publisher:
            publisher.put("a/b", FULL_CONTENT)
        process.kill()
    assert sorted(map(len, read_tree(tmp_path).values())) == [len(FULL_CONTENT), 2000]
    assert read_tree(tmp_path)["a/b"] == FULL_CONTENT

    with publishing(tmp_path) as publisher:
        publisher.put("a/b", FULL_CONTENT)

    assert read_tree(tmp_path) == {"a/b": FULL_CONTENT}


def test_concurrent_writers_expose_only_complete_versions(tmp_path, monkeypatch):
    monkeypatch.setattr("os.path.ismount", lambda path: True)
    versions = [bytes([n]) * (100_000 * n) for n in range(1, 9)]

    def write_and_verify(content):
        publisher.put("a/b", content)
        return (tmp_path / "a/b").read_bytes() in versions

    with publishing(tmp_path) as publisher, ThreadPoolExecutor(8) as pool:
        assert all(pool.map(write_and_verify, versions * 50))

    assert list(read_tree(tmp_path)) == ["a/b"]


def test_all_sinks_publish_on_a_mount_point(spark, output, monkeypatch):
    monkeypatch.setattr("os.path.ismount", lambda path: path == str(output))
    df = spark.range(4).selectExpr(
        "id % 2 AS pos", "binary('x') AS record", "'s' AS source"
    )

    write_files(spark.sql("SELECT 'a/b' AS out_path, binary('y') AS content"), output)
    write_tfrecords(df.distinct().selectExpr("*", "'one' AS shard"), output)
    write_manifests(df.distinct().selectExpr("*", "'two' AS shard"), output)

    files = read_tree(output)
    assert (files.pop("a/b"), files.pop("one")) == (b"y", plain.frame(b"x") * 2)
    manifest_sources = {
        path: plain.manifest(content)[-1] for path, content in files.items()
    }
    assert manifest_sources == {"one.metadata": ["s", "s"], "two.metadata": ["s", "s"]}


def test_interrupted_upload_is_never_committed(tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "_unfinished_uploads", set())
    monkeypatch.setattr(storage.shutil, "copyfileobj", make_interrupted_copy(400))

    with publishing(in_bucket("gs://bucket/out", tmp_path)) as publisher:
        with pytest.raises(InterruptedError):
            publisher.put("a/b", FULL_CONTENT)

    assert [upload.closed for upload in storage._unfinished_uploads] == [False]


def test_process_exit_does_not_commit_interrupted_upload(tmp_path):
    command = [sys.executable, "-c", FAILING_UPLOADER_SCRIPT, str(tmp_path)]

    result = subprocess.run(command, cwd=Path(storage.__file__).parents[1], check=False)

    assert (result.returncode, read_tree(tmp_path)) == (3, {"bucket/out/old": b"whole"})
