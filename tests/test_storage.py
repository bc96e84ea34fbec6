"""Tests for storage locations, atomic publishing, scratch tables and the batch table."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyarrow import fs

from shardwright import scratch
from shardwright.sinks import batch_table
from shardwright.storage import Folder, publishing
from tests.model import assert_rows
from tests.samples import read_tree


@pytest.mark.parametrize(
    ("location", "uri"),
    [
        ("GS://bucket//a/b/", "gs://bucket/a/b"),
        ("s3a://bucket", "s3a://bucket"),
        ("hdfs:///a b/%20", "hdfs:///a b/%20"),
        ("hdfs:/scratch", "hdfs:///scratch"),
        ("file:/data/./x/", "file:///data/x"),
        ("file:///data/a%20", "file:///data/a%20"),
        (Path("/data"), "file:///data"),
    ],
)
def test_locations_are_normalized(location, uri):
    assert Folder(location).uri == uri


@pytest.mark.parametrize("location", ["", None])
def test_location_is_required(location):
    with pytest.raises(ValueError, match="required"):
        Folder(location)


def test_uncommitted_write_keeps_old_file_and_leaves_no_temp_files(tmp_path):
    with publishing(tmp_path / "out") as publisher:
        publisher.put("a/b.gz", b"old")
        publisher.draft_of(b"half of the new")
        assert read_tree(tmp_path / "out") == {"a/b.gz": b"old"}
    assert list(tmp_path.iterdir()) == [tmp_path / "out"]


@pytest.mark.parametrize("path", ["../secret", "/secret", "a//b", "a/./b", "", "a\0"])
def test_paths_cannot_escape_root(tmp_path, path):
    (tmp_path / "secret").write_bytes(b"outside")
    with publishing(tmp_path / "root") as publisher, pytest.raises(
        ValueError, match="plain path"
    ):
        publisher.put(path, b"")
    assert Folder(tmp_path / "root").read(path) is None


@pytest.mark.parametrize("is_object_store", [False, True])
def test_remote_locations_use_their_file_system(tmp_path, monkeypatch, is_object_store):
    class FakeFileSystem:
        @staticmethod
        def from_uri(uri):
            return (
                fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()),
                uri.partition("://")[2],
            )

    monkeypatch.setattr(fs, "FileSystem", FakeFileSystem)
    monkeypatch.setattr(Folder, "is_object_store", is_object_store)
    if is_object_store:
        # Unlike a real object store, the fake needs parent directories to exist.
        (tmp_path / "bucket/data/a").mkdir(parents=True)
    bucket = Folder("gs://bucket/data")
    with publishing(bucket) as publisher:
        publisher.put("a/.b.gz", b"12345")

    assert read_tree(tmp_path) == {"bucket/data/a/.b.gz": b"12345"}
    assert [entry[:3] for entry in bucket.entries()] == [("a", True, None)]
    assert [entry[:3] for entry in bucket.entries("a")] == [("a/.b.gz", False, 5)]
    assert (bucket.read("a/.b.gz", 1, 2), bucket.read("gone")) == (b"23", None)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope():
        file = Path(str(Folder(scratch.materialize(spark.range(3)).inputFiles()[0])))
        assert file.exists()
        assert file.is_relative_to(str(Folder(spark.sparkContext.getCheckpointDir())))
    assert not file.parent.exists()


def session(master, **settings):
    """Return a minimal SparkSession stub for resolving the shared folder."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_checkpoint_dir_is_required_unless_session_is_local():
    configured_session = session(
        "yarn", **{"spark.checkpoint.dir": "gs://bucket/scratch"}
    )
    assert scratch.get_shared_folder(configured_session).uri == "gs://bucket/scratch"
    assert scratch.get_shared_folder(session("local[2]")).exists()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(session("yarn"))


def test_batch_upserts_are_idempotent_and_survive_snapshots(spark, output, monkeypatch):
    monkeypatch.setattr(batch_table, "BATCHES_PER_SNAPSHOT", 2)
    table = batch_table.BatchTable(spark, output, "id bigint, value string", ["id"])

    def make_batch_df(start_id, value):
        return spark.range(start_id, start_id + 2).selectExpr(
            "id", f"'{value}' AS value"
        )

    assert_rows(table.read(), [])
    for batch_id, value in enumerate("abcd"):
        assert table.apply(batch_id, make_batch_df(batch_id, value))
    assert not table.apply(3, make_batch_df(0, "replayed"))
    assert_rows(
        table.read(), [(0, "a", 0), (1, "b", 1), (2, "c", 2), (3, "d", 3), (4, "d", 3)]
    )
    assert_rows(table.read(before=2), [(0, "a", 0), (1, "b", 1), (2, "b", 1)])


def test_next_batch_id_lists_only_latest_commit_markers(spark, output, monkeypatch):
    table = batch_table.BatchTable(spark, output, "id bigint")
    original_entries = Folder.entries
    listed = []
    for batch_id in (0, 999, 1000, 2_000_000, 2_000_001):
        table.apply(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
    assert_rows(
        table.read(before=2_000_001), [(n, n) for n in (0, 999, 1000, 2_000_000)]
    )

    def spy_entries(*args):
        listed.extend(entries := list(original_entries(*args)))
        return entries

    monkeypatch.setattr(Folder, "entries", spy_entries)

    assert table.next_batch_id() == 2_000_002
    assert sum(not entry.is_folder for entry in listed) == 2
