"""Sources and jobs give the same results on directories as on DataFrames, and can be rerun."""

import os
import tracemalloc
from collections import Counter
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from shardwright import tasks
from shardwright.plans import chain, convert, merge, pack, rewrite, split
from shardwright.reports.captures import jpeg_headers
from shardwright.sinks.shards import write_tfrecords
from shardwright.sources import listing, record_files, records
from shardwright.sources.trees import scan_files
from shardwright.storage import Folder
from tests import plain, samples
from tests.model import assert_rows
from tests.samples import read_tree, write_tree

PACK_OPTIONS = pack.PackOptions(
    "train-", 50, include_background=True, extra_args=["split=val"]
)
MERGE_OPTIONS = merge.MergeOptions(prefix="mix-", shard_size=6, max_count=10)


def make_files_df(spark, files):
    non_null_files = {
        path: content for path, content in files.items() if content is not None
    }
    return spark.createDataFrame(samples.file_table(non_null_files))


def get_file_stats(folder):
    """Return each file's inode and mtime, which reveal a rewrite even with identical content."""
    stats = {path: (folder / path).stat() for path in read_tree(folder)}
    return {path: (stat.st_ino, stat.st_mtime_ns) for path, stat in stats.items()}


def touched(folder, before):
    return {
        path
        for path, stat in get_file_stats(folder).items()
        if before.get(path) != stat
    }


def test_multi_pass_listing_finds_all_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "FOLDERS_PER_VISIT", 2)
    monkeypatch.setattr(listing, "FILES_PER_VISIT", 2)
    files = {f"{top}/_b/.c/{n}": b"x" * n for top in "uvw" for n in range(3)} | {
        "root": b""
    }
    write_tree(tmp_path, files)
    (tmp_path / "empty folder").mkdir()
    (tmp_path / "u" / "circle").symlink_to(tmp_path)
    os.utime(tmp_path / "root", (0, 86400.5))

    files_df = scan_files(spark, tmp_path).read()

    expected = [(path, len(content), content) for path, content in files.items()]
    assert_rows(files_df.select("rel_path", "size_bytes", "content"), expected)
    assert files_df.where("folder IS NULL").first().modified_at == datetime(
        1970, 1, 2, 0, 0, 0, 500000
    )
    with pytest.raises(FileNotFoundError):
        scan_files(spark, tmp_path / "missing")


def test_flat_folder_is_listed_in_bounded_memory(tmp_path):
    write_tree(tmp_path, {f"{n:0100d}": b"x" for n in range(5000)})

    tracemalloc.start()
    sizes = Counter(
        entry.size_bytes
        for entry in listing._list_breadth_first(Folder(tmp_path), 1, 10, "", True)
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert sizes == {1: 10, None: 4990}
    assert peak < 5000 * 100 / 5


@pytest.mark.parametrize("piece_bytes", [record_files.PIECE_BYTES, 700, 20])
def test_shard_reads_are_independent_of_split_size(
    spark, tmp_path, monkeypatch, piece_bytes
):
    monkeypatch.setattr(record_files, "PIECE_BYTES", piece_bytes)
    monkeypatch.setattr(record_files, "TASK_BYTES", 3 * piece_bytes)
    files = samples.shard_files()

    expected = [
        (path, index, offset, state, None if record is None else len(record), record)
        for path in filter(plain.is_shard, files)
        for index, (offset, state, record) in enumerate(plain.frames(files[path]))
    ]
    assert_rows(records.read_tfrecords(spark, write_tree(tmp_path, files)), expected)


@pytest.mark.parametrize(
    ("job", "files", "arguments"),
    [
        (convert.hdr_to_jpeg, samples.hdr_files, ["-tonemap"]),
        (pack.images_to_tfrecords, samples.image_files, [PACK_OPTIONS]),
        (split.split_by_class, samples.shard_files, ["1-5,-7"]),
        (merge.balanced_merge, samples.class_files, [MERGE_OPTIONS]),
        (merge.rebalance_shards, samples.shard_files, [MERGE_OPTIONS]),
        (rewrite.compact_shards, samples.shard_files, [40]),
        (rewrite.tag_shards, samples.shard_files, [["split=val"]]),
    ],
)
def test_folder_and_dataframe_inputs_produce_same_output(
    spark, tmp_path, monkeypatch, job, files, arguments
):
    monkeypatch.setattr(record_files, "PIECE_BYTES", 100)
    monkeypatch.setattr(record_files, "TASK_BYTES", 1000)
    monkeypatch.setattr(tasks, "is_local", lambda _: False)

    from_folder = job(
        spark,
        f"file://{write_tree(tmp_path / 'in', files())}",
        tmp_path / "a",
        *arguments,
    )
    from_df = job(
        spark, make_files_df(spark, files()).repartition(3), tmp_path / "b", *arguments
    )

    assert read_tree(tmp_path / "a") == read_tree(tmp_path / "b") != {}
    assert from_folder.report.counts == from_df.report.counts
    assert sorted(os.listdir(tmp_path)) == ["a", "b", "in"]


def test_jpeg_headers_are_found_at_any_offset(spark, tmp_path):
    comments = 3 * samples.segment(0xFE, bytes(60_000))
    files = {
        "early.jpg": samples.jpeg(1, scan=comments),
        "late.jpg": samples.jpeg(2, before=comments),
    }

    headers_df = jpeg_headers(scan_files(spark, write_tree(tmp_path, files)))

    assert_rows(
        headers_df.select("rel_path", "width"), [("early.jpg", 1), ("late.jpg", 2)]
    )


def test_dot_in_prefix_does_not_cause_manifest_name_collision(spark, output):
    df = spark.range(2).selectExpr(
        "concat('v2.1-', id) AS shard", "0 AS pos", "X'' AS record", "'s' AS source"
    )

    write_tfrecords(df, output)

    assert sorted(read_tree(output)) == [
        "v2.1-0",
        "v2.1-0.metadata",
        "v2.1-1",
        "v2.1-1.metadata",
    ]


def test_backgrounds_can_come_from_folder_or_dataframe(spark, tmp_path):
    shards = samples.shard_files()
    images = samples.image_files()
    (tmp_path / "outside_empty_rgb.jpg").write_bytes(b"must not be reached")

    rewrite.add_backgrounds_to_shards(
        spark,
        write_tree(tmp_path / "shards", shards),
        tmp_path / "a",
        make_files_df(spark, images),
    )
    result = rewrite.add_backgrounds_to_shards(
        spark,
        make_files_df(spark, shards),
        tmp_path / "b",
        write_tree(tmp_path / "images", images),
    )

    assert read_tree(tmp_path / "a") == read_tree(tmp_path / "b")
    assert result.written.where("action = 'added'").count() == 4


@pytest.mark.parametrize(
    ("job", "files", "options"),
    [
        (pack.images_to_tfrecords, samples.image_files, PACK_OPTIONS),
        (merge.balanced_merge, samples.class_files, MERGE_OPTIONS),
    ],
)
def test_resume_rewrites_only_incomplete_shards(
    spark, tmp_path, output, job, files, options
):
    source = write_tree(tmp_path / "in", files())
    job(spark, source, output, options)
    baseline = read_tree(output)
    truncated, corrupt, no_manifest, missing = incomplete = sorted(
        filter(plain.is_shard, baseline)
    )[1:5]
    (output / truncated).write_bytes(
        baseline[truncated][: plain.frames(baseline[truncated])[1][0]]
    )
    (output / corrupt).write_bytes(samples.corrupt_byte(baseline[corrupt], -1))
    (output / no_manifest).with_suffix(".metadata").unlink()
    (output / missing).unlink()
    before = get_file_stats(output)

    result = job(spark, source, output, options, resume=True)

    assert read_tree(output) == baseline
    assert touched(output, before) == {
        *incomplete,
        *(plain.stem(shard) + ".metadata" for shard in incomplete),
    }
    assert {row.shard for row in result.written.where("NOT kept").collect()} == set(
        incomplete
    )
    assert result.written.count() == result.report.counts["ok"]


def test_complete_output_is_kept_and_conflicting_run_is_rejected(
    spark, tmp_path, output
):
    source = write_tree(
        tmp_path / "in", {f"{n}.jpg": samples.jpeg(n + 1) for n in range(5)}
    )
    options = pack.PackOptions(shard_size=2)
    pack.images_to_tfrecords(spark, source, output, options)
    before = get_file_stats(output)

    pack.images_to_tfrecords(spark, source, output, options, resume=True)
    with pytest.raises(FileExistsError, match="00001.tfrecord"):
        pack.images_to_tfrecords(spark, source, output, replace(options, shard_size=5))

    assert get_file_stats(output) == before


def test_resumed_conversion_writes_only_missing_files(spark, tmp_path, output):
    source = write_tree(tmp_path / "in", samples.hdr_files())
    report = convert.hdr_to_jpeg(spark, source, output).report
    assert report.counts == {"ok": 10, "superseded": 1, "unreadable": 7}
    baseline = read_tree(output)
    (output / "van/day/2_rgb.jpeg").unlink()
    before = get_file_stats(output)

    convert.hdr_to_jpeg(spark, source, output, resume=True)

    assert (read_tree(output), touched(output, before)) == (
        baseline,
        {"van/day/2_rgb.jpeg"},
    )


def test_resumed_conversion_detects_changed_files_and_options(spark, tmp_path, output):
    images = {f"{n}.hdr": samples.hdr(samples.make_rgbe(8, 8, n)) for n in range(3)}
    source = write_tree(tmp_path / "in", images)
    convert.hdr_to_jpeg(spark, source, output)
    baseline = read_tree(output)
    before = get_file_stats(output)

    convert.hdr_to_jpeg(
        spark, write_tree(source, {"0.hdr": images["1.hdr"]}), output, (), True
    )
    assert read_tree(output) == baseline | {"0.jpeg": baseline["1.jpeg"]}
    assert touched(output, before) == {"0.jpeg"}

    convert.hdr_to_jpeg(spark, source, output, "-resize 50%", resume=True)
    assert {
        plain.parse_jpeg_header(content)[:2] for content in read_tree(output).values()
    } == {(4, 4)}


def test_resumed_conversion_detects_single_jpeg_with_different_options(
    spark, tmp_path, output
):
    images = {f"{n}.hdr": samples.hdr(samples.make_rgbe(8, 8, n)) for n in range(200)}
    source = write_tree(tmp_path / "in", images)
    convert.hdr_to_jpeg(spark, source, output)
    baseline = read_tree(output)
    convert.hdr_to_jpeg(
        spark, make_files_df(spark, {"7.hdr": images["7.hdr"]}), output, "-negate"
    )
    before = get_file_stats(output)

    convert.hdr_to_jpeg(spark, source, output, resume=True)

    assert (read_tree(output), touched(output, before)) == (baseline, {"7.jpeg"})


def test_resumed_split_after_upload_writes_each_record_once(spark, tmp_path, output):
    a0, b0, b1 = (samples.shard(samples.record(1, name)) for name in ("A0", "B0", "B1"))
    other_class = samples.shard(samples.record(2))
    source = write_tree(tmp_path / "in", {"b.tfrecord": b0 + b1 + other_class})
    split.split_by_class(spark, source, output)
    before = get_file_stats(output)

    split.split_by_class(
        spark, write_tree(source, {"a.tfrecord": a0}), output, resume=True
    )

    renumbered = {
        f"class_00001/{n:05d}.tfrecord": frame for n, frame in enumerate([a0, b0, b1])
    }
    assert read_tree(output) == renumbered | {"class_00002/00000.tfrecord": other_class}
    assert touched(output, before) == renumbered.keys()


def test_resumed_pack_detects_changed_images_and_options(spark, tmp_path, output):
    files = {
        f"{name}_rgb.jpg": samples.jpeg(scan=b"old")
        for name in ("0", "1", "1_empty", "2")
    }
    source = write_tree(tmp_path / "in", files)
    options = replace(PACK_OPTIONS, shard_size=1)
    pack.images_to_tfrecords(spark, source, output, options)
    before = get_file_stats(output)
    write_tree(
        source,
        dict.fromkeys(["0_rgb.jpg", "1_empty_rgb.jpg"], samples.jpeg(scan=b"new")),
    )

    result = pack.images_to_tfrecords(spark, source, output, options, resume=True)
    assert [row.rel_path for row in result.written.where("kept").collect()] == [
        "2_rgb.jpg"
    ]
    assert len(touched(output, before)) == 4

    new_options = replace(options, image_class=2)
    pack.images_to_tfrecords(spark, source, output, new_options, resume=True)
    pack.images_to_tfrecords(spark, source, tmp_path / "unbroken", new_options)
    assert read_tree(output) == read_tree(tmp_path / "unbroken")


def test_resumed_pipeline_rewrites_only_missing_files_in_each_stage(
    spark, tmp_path, monkeypatch
):
    source = write_tree(tmp_path / "in", samples.hdr_files())
    output_root = tmp_path / "trees"
    labels_df = spark.sql("SELECT 'van' AS folder, 3L AS class_id")
    arguments = (
        spark,
        source,
        output_root / "shards",
        labels_df,
        output_root,
        MERGE_OPTIONS,
    )
    captures = scan_files(spark, source)
    with monkeypatch.context() as patch:
        # On a first run, each stage passes its output downstream without listing it.
        patch.delattr("shardwright.sources.trees.list_files")
        chain.hdr_to_balanced_shards(spark, captures, *arguments[2:])
    baseline = read_tree(output_root)
    deleted_paths = {"jpeg/van/day/1_rgb.jpeg", "classes/class_00003/00001.tfrecord"}
    for path in deleted_paths:
        (output_root / path).unlink()
    before = get_file_stats(output_root)

    chain.hdr_to_balanced_shards(*arguments, resume=True)

    assert (read_tree(output_root), touched(output_root, before)) == (
        baseline,
        deleted_paths,
    )


def test_apply_uploads_is_incremental_and_idempotent(spark, tmp_path, output):
    tree = convert.IncrementalJpegTree(spark, output, tmp_path / "state")
    tree.convert(write_tree(tmp_path / "in", samples.hdr_files()))
    uploads_df = spark.createDataFrame(samples.uploads_table(samples.hdr_uploads()))

    for expected in ({"van/day/1_rgb.jpeg", "new/a.jpeg", "bad/null.jpeg"}, set()):
        before = get_file_stats(output)
        assert tree.apply_uploads(uploads_df).report.counts == {
            "no_content": 1,
            "ok": 5,
            "unreadable": 1,
        }
        assert touched(output, before) == expected


def test_new_images_are_packed_once(spark, tmp_path):
    source = tmp_path / "in"
    packed_dir = write_tree(tmp_path / "packed", {})
    batches = [
        {"a.jpg": samples.jpeg(), "b.jpg": samples.jpeg()},
        {"c.jpg": samples.jpeg()},
        {},
    ]

    for batch_id, files in enumerate(batches):
        result = pack.pack_new_images(
            spark, write_tree(source, files), packed_dir / str(batch_id), packed_dir
        )
        assert sorted(row.rel_path for row in result.written.collect()) == list(files)
    with pytest.raises(FileExistsError):
        pack.pack_new_images(spark, source, packed_dir / "0", packed_dir)


def test_retried_append_does_not_duplicate_records(spark, tmp_path, output):
    existing = {
        "class_00001/00004.tfrecord": b"old",
        "class_1/00009.tfrecord": b"other spelling",
    }
    new_records = [
        samples.record(1, "a"),
        samples.record(2, "b"),
        samples.record(1, "c"),
    ]
    source = write_tree(tmp_path / "in", {"shard": samples.shard(*new_records)})
    before = get_file_stats(write_tree(output, existing))

    split.append_to_class_dirs(spark, source, output, tmp_path / "state")
    (output / "class_00001/00005.tfrecord").unlink()
    split.append_to_class_dirs(spark, source, output, tmp_path / "state")

    new_paths = [
        "class_00001/00005.tfrecord",
        "class_00002/00000.tfrecord",
        "class_00001/00006.tfrecord",
    ]
    assert read_tree(output) == existing | dict(
        zip(new_paths, map(plain.frame, new_records))
    )
    assert touched(output, before) == set(new_paths)
    with pytest.raises(ValueError, match="other records"):
        changed_source = write_tree(source, {"shard": samples.shard(new_records[0])})
        split.append_to_class_dirs(spark, changed_source, output, tmp_path / "state")


def test_job_never_reads_its_own_output(spark, tmp_path):
    source = write_tree(
        tmp_path, {"shard": samples.shard(samples.record(7), samples.record(7))}
    )

    for _ in range(2):
        split.split_by_class(spark, source, source / "classes")

    assert Counter(path.split("/")[0] for path in read_tree(source)) == {
        "shard": 1,
        "classes": 2,
    }
    with pytest.raises(ValueError, match="own input"):
        split.split_by_class(spark, source, source)


def test_invalid_arguments_are_rejected_before_any_write(spark, tmp_path, output):
    invalid_calls = [
        lambda: convert.hdr_to_jpeg(spark, tmp_path, output, "-swirl"),
        lambda: split.split_by_class(spark, tmp_path, output, "1, 2"),
        lambda: merge.MergeOptions(class_filter="1-"),
        lambda: merge.MergeOptions(max_count=0),
        lambda: pack.PackOptions(shard_size=0),
        lambda: pack.images_to_tfrecords(spark, tmp_path, ""),
    ]
    for call in invalid_calls:
        with pytest.raises(ValueError):
            call()
    assert not output.exists()


def test_partially_written_shard_is_not_published(spark, tmp_path, output):
    df = spark.range(4).selectExpr(
        "'a' AS shard", "least(id, 2) AS pos", "binary('x') AS record", "'s' AS source"
    )

    with pytest.raises(PySparkException, match="repeat or are out of order"):
        write_tfrecords(df, output)

    assert read_tree(tmp_path) == {}
