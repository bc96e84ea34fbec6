"""End-to-end CLI tests, from HDR captures to balanced shards."""

import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shardwright.cli import main
from shardwright.plans.pack import images_to_tfrecords
from shardwright.streaming.arrivals import watch_folder
from shardwright.streaming.files import PackStream
from tests import plain, samples
from tests.model import assert_rows


def test_convert_pack_split_merge_pipeline(spark, tmp_path, monkeypatch, caplog):
    monkeypatch.chdir(tmp_path)
    names = ["van/1_rgb", "van/1_empty_rgb", "van/2_rgb", "cone/1_rgb"]
    captures = {
        f"{name}.hdr": samples.hdr(samples.make_rgbe(16, 8, n))
        for n, name in enumerate(names)
    }
    samples.write_tree(tmp_path / "hdr", captures | {"cone/cut.hdr": b"#?RADIANCE\n"})

    main(
        [
            "convert",
            "--input",
            "hdr",
            "--output",
            "jpeg",
            "--skipped",
            "log",
            "--options=-resize 50%",
        ]
    )
    for command in (
        "pack --input jpeg/van --output packed/van --image-class 1 --include-background set=a",
        "pack --input jpeg/cone --output packed/cone --image-class -7 --shard-size 10",
        "split --input packed --output classes --filter=-7,0-5",
        "merge --input classes --output train --max-count 4 --shard-size 8",
        "report audit-manifests --input train --output audit",
    ):
        main(command.split())

    records = [
        plain.parse_features(payload)
        for _, _, payload in plain.frames((tmp_path / "train/00000").read_bytes())
    ]
    record_counts = Counter(
        (plain.value(r, plain.LABEL, "int64"), plain.text(r, "image/filename"), len(r))
        for r in records
    )
    assert record_counts == {
        (1, "1_rgb.jpeg", 12): 2,
        (1, "2_rgb.jpeg", 9): 2,
        (-7, "1_rgb.jpeg", 8): 4,
    }
    assert {plain.value(record, "image/width", "int64") for record in records} == {8}
    assert [
        row.status for row in spark.read.parquet(str(tmp_path / "audit")).collect()
    ] == ["ok"]
    assert (
        spark.read.parquet(str(tmp_path / "log/convert")).first().rel_path
        == "cone/cut.hdr"
    )
    assert "convert: 4 ok, 1 unreadable" in caplog.text


@pytest.mark.parametrize(
    ("line", "table", "n_files"),
    [
        ("pack --no-blacklist --file-filter _empty_ --shard-size 2", "image_files", 4),
        ("pack-hdr --shard-size 99 --options=-flip", "hdr_files", 2),
        ("rebalance --filter 0-1 --match-largest --shard-size 100", "shard_files", 4),
        ("compact --shard-size 100", "shard_files", 4),
        ("tag a=b", "shard_files", 10),
        ("export", "class_files", 78),
    ],
)
def test_commands_accept_input_table(spark, awkward, output, line, table, n_files):
    main(
        [
            *line.split(),
            f"--input-table={awkward.path}/{table}.parquet",
            f"--output={output}",
        ]
    )

    assert len(samples.read_tree(output)) == n_files


def test_follow_images_packs_each_new_file_once_regardless_of_mtime(
    spark, tmp_path, output
):
    input_dir = tmp_path / "in [1] %20"
    names = ["a b/é%20=.jpg", "c.jpg", "old.jpg"]
    for name in names:
        samples.write_tree(input_dir, {name: samples.jpeg()})
        if name == "old.jpg":
            os.utime(input_dir / name, (1, 1))
        main(
            [
                "follow-images",
                f"--input={input_dir}",
                f"--output={output}",
                f"--state={tmp_path}/s",
            ]
        )

    manifests = sorted(output.glob("*.metadata"))
    assert [plain.manifest(path.read_bytes())[3] for path in manifests] == [
        [n] for n in names
    ]


def test_streaming_outcomes_match_batch_job(spark, tmp_path):
    names = ["a/1.jpg", "a/_2.jpg", "a/.3.jpg", "_rgb/4.jpg", ".x.jpg"]
    files = dict.fromkeys(names, samples.jpeg()) | {"empty.jpg": b""}
    input_dir = samples.write_tree(tmp_path / "in", files)
    batch_report = images_to_tfrecords(spark, input_dir, tmp_path / "batch").report
    stream = PackStream(spark, input_dir / "packed", input_dir / "state")

    for _ in range(2):
        watch_folder(stream, input_dir, apart_from=input_dir / "packed")

    assert batch_report.counts == {"ok": 5, "unreadable": 1}
    columns = ["rel_path", "outcome"]
    assert_rows(
        stream.results().select(columns),
        batch_report.outcomes.select(columns).collect(),
    )


def test_inventory_replaces_file_listing(spark, tmp_path, output, monkeypatch):
    shard = samples.shard(samples.record(7))
    root = samples.write_tree(tmp_path / "in", {"listed": shard, "unlisted": shard})
    inventory = pa.table({"rel_path": ["listed"] * 2, "size_bytes": [len(shard)] * 2})
    pq.write_table(inventory, tmp_path / "inventory")
    monkeypatch.delattr("shardwright.sources.trees.list_files")

    main(
        [
            "split",
            f"--input={root}",
            f"--inventory={tmp_path}/inventory",
            f"--output={output}",
        ]
    )

    assert samples.read_tree(output) == {"class_00007/00000.tfrecord": shard}


def test_multi_root_datasets_can_be_merged_replayed_and_repacked(
    spark, tmp_path, monkeypatch
):
    monkeypatch.chdir(tmp_path)
    files = {"a/1_rgb.jpg": samples.jpeg(1), "b/1_rgb.jpg": samples.jpeg(2)}
    samples.write_tree(tmp_path, files | {"b/1_empty_rgb.jpg": b"background"})
    for command in (
        "pack-roots --input a --also b --output packed --shard-size 9 --include-background",
        "split --input packed --output classes",
        "merge --input classes --output train --max-count 5 --shard-size 3",
        "replay --input train --sources classes --output again",
        "pack --input a --output old",
        "repack --input old --images b --output new",
    ):
        main(command.split())

    def read_features(shard):
        frames = plain.frames((tmp_path / shard).read_bytes())
        return sorted(
            (plain.parse_features(record) for _, _, record in frames), key=len
        )

    first, second = (
        plain.base_features(str(tmp_path / path), files[path]) for path in files
    )
    background = plain.background_features(
        f"{tmp_path}/b/1_empty_rgb.jpg", b"background"
    )
    assert read_features("packed/00000.tfrecord") == [first, second | background]
    assert samples.read_tree(tmp_path / "again") == samples.read_tree(
        tmp_path / "train"
    )
    assert read_features("new/00000.tfrecord") == [
        plain.base_features("1_rgb.jpg", samples.jpeg(2))
    ]


@pytest.mark.parametrize(
    "line",
    [
        "pack --output out",
        "pack --input in",
        "pack --input in --output out --shard-size 0",
        "split --input in --output out --filter 1-2-3",
        "convert --input in --output out --options=-swirl",
    ],
)
def test_invalid_arguments_exit_with_usage_error(line):
    with pytest.raises(SystemExit) as exc_info:
        main(line.split())
    assert exc_info.value.code == 2
