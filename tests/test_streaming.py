"""Streaming jobs match batch results despite late rows, duplicates, a crash and restarts."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shardwright.operators.sampling import balance_classes
from shardwright.plans.pack import PackOptions
from shardwright.queries.tables import SCHEMAS, load_tree
from shardwright.sources.trees import scan_class_dirs
from shardwright.streaming.arrivals import stream_table
from shardwright.streaming.files import ConvertStream, PackStream, SplitStream
from shardwright.streaming.tables import (
    ArrivalReportStream,
    BackgroundPairStream,
    ClassSampleStream,
)
from tests import plain
from tests.model import (
    assert_class_files,
    assert_jpegs_match,
    assert_rows,
    group,
    read_written_records,
)
from tests.samples import read_tree, write_tree


@pytest.fixture
def state(tmp_path):
    return tmp_path / "state"


@pytest.fixture
def deliver(spark, data, tmp_path, monkeypatch):
    """Stream a table in three random micro-batches, replaying the second after a crash."""

    def run(job, table_name):
        table = pq.read_table(f"{data.path}/{table_name}.parquet")
        input_dir = tmp_path / "inbox [1]"
        input_dir.mkdir()
        batch_assignments = random.Random(0).choices(range(3), k=len(table))
        for batch_index in range(3):
            rows = (
                table.filter([i == batch_index for i in batch_assignments])
                if batch_assignments
                else table
            )
            pq.write_table(rows, input_dir / f"{batch_index}.parquet")
        stream_df = stream_table(
            spark, input_dir, SCHEMAS[table_name], files_per_batch=1
        )
        original_handle = job.handle

        def handle_then_crash(batch_df, batch_id):
            original_handle(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("stopped on purpose")

        with monkeypatch.context() as patch:
            patch.setattr(job, "handle", handle_then_crash)
            with pytest.raises(StreamingQueryException, match="on purpose"):
                job.start(stream_df).awaitTermination()
        job.start(stream_df).awaitTermination()
        return job.results()

    return run


def test_convert_stream(spark, data, output, state, deliver, tmp_path):
    versions_df = deliver(ConvertStream(spark, output, state), "hdr_uploads")

    latest_uploads = data.newest_uploads
    files = read_tree(output)
    assert_rows(
        versions_df.select("out_path", "upload_id"),
        [(path, latest_uploads[path]["upload_id"]) for path in latest_uploads],
    )
    assert files.keys() == latest_uploads.keys()
    pairs = [
        (files[path], plain.decode_hdr_pixels(latest_uploads[path]["content"]))
        for path in files
    ]
    assert_jpegs_match(spark, tmp_path / "seen", pairs)


def test_pack_stream(spark, data, output, state, deliver):
    job = PackStream(spark, output, state, PackOptions("live-", 40))
    rows = deliver(job, "image_files").collect()

    assert sorted(row.rel_path for row in rows) == list(data.chosen_images)
    packed_rows = [row for row in rows if row.outcome == "ok"]
    assert sorted(row.rel_path for row in packed_rows) == list(data.packable)
    for row, record in zip(
        packed_rows, read_written_records(output, packed_rows, lambda row: row.rel_path)
    ):
        assert plain.parse_features(record) == plain.base_features(
            row.rel_path, data.images[row.rel_path]
        )
    shard_sizes = Counter((row.batch_id, row.shard) for row in packed_rows)
    assert [shard for _, shard in sorted(shard_sizes)] == [
        f"live-{n:05d}.tfrecord" for n in range(len(shard_sizes))
    ]
    partial_shard_batch_ids = [
        batch_id for (batch_id, _), size in shard_sizes.items() if size != 40
    ]
    assert len(partial_shard_batch_ids) == len(set(partial_shard_batch_ids))


def test_split_stream(spark, data, output, state, deliver):
    results_df = deliver(SplitStream(spark, output, state), "shard_files")

    rows = (
        results_df.where("outcome = 'ok'")
        .withColumnRenamed("shard", "out_path")
        .collect()
    )
    records_by_key = {record[:2]: record for record in data.labelled}
    assert_rows(
        [(*row[:2], row.class_id) for row in rows],
        [(*record[:2], record.label) for record in data.labelled],
    )
    assert_class_files(rows)
    assert read_tree(output) == {
        row.out_path: plain.frame(records_by_key[row[:2]].data) for row in rows
    }


def test_class_sample_stream_matches_batch_sampling(spark, data, state, deliver):
    sampled_df = deliver(
        ClassSampleStream(spark, state, quota=12, seed=5), "class_files"
    )

    catalog_df = scan_class_dirs(
        spark, load_tree(spark, data.path, "class_files")
    ).names("class_id")
    assert_rows(
        sampled_df,
        balance_classes(catalog_df, ["rel_path"], 12, 5)
        .select(sampled_df.columns)
        .collect(),
    )


def test_background_pair_stream(spark, data, state, deliver):
    expected = []
    for path, content in data.packable.items():
        background_path = path.replace("_rgb", "_empty_rgb")
        background_md5 = plain.md5(data.images.get(background_path))
        expected.append(
            (
                path,
                plain.md5(content),
                background_md5 and background_path,
                background_md5,
            )
        )
    assert_rows(deliver(BackgroundPairStream(spark, state), "image_files"), expected)


def test_arrival_report_stream(spark, data, state, deliver):
    def get_group_key(row):
        rejection_checks = {
            "ignored": not plain.is_jpeg_name(row["rel_path"]),
            "excluded": "_empty_" in row["rel_path"],
            "no_content": row["content"] is None,
            "unreadable": not plain.parse_jpeg_header(row["content"]),
        }
        outcome = next(filter(rejection_checks.get, rejection_checks), "ok")
        return row["modified_at"].date(), row["folder"] or "", outcome

    groups = group(data.listing("image_files").values(), get_group_key)
    expected = [
        (*key, len(rows), sum(row["size_bytes"] for row in rows))
        for key, rows in groups.items()
    ]
    assert_rows(deliver(ArrivalReportStream(spark, state), "image_files"), expected)


@pytest.mark.parametrize("job", [PackStream, SplitStream])
def test_new_stream_rejects_non_empty_output(spark, output, state, job):
    with pytest.raises(FileExistsError):
        job(spark, write_tree(output, {"00000.tfrecord": b""}), state)
