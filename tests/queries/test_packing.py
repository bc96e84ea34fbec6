"""Test packing queries and their output files against brute-force reference implementations."""

import json
from collections import Counter

from shardwright.queries import packing
from tests import plain
from tests.model import (
    assert_class_files,
    assert_full_shards,
    assert_jpegs_match,
    assert_rows,
    value_or_default,
    group,
    read_written_records,
)
from tests.samples import read_tree


def assert_packed(output, rows, name_pattern, shard_size, features):
    """Assert that shards are full, have manifests and match the expected features per path."""
    assert sorted(row.rel_path for row in rows) == sorted(features)
    assert_full_shards(rows, name_pattern, shard_size)
    for row, record in zip(
        rows, read_written_records(output, rows, lambda row: row.rel_path)
    ):
        assert plain.parse_features(record) == features[row.rel_path]


def test_images_to_tfrecords(spark, data, output):
    rows = packing.images_to_tfrecords(spark, data.path, output).collect()

    expected = [
        (
            (
                path,
                "packed",
                *plain.parse_jpeg_header(content)[:2],
                1002,
                plain.md5(content),
            )
            if path in data.packable
            else (path, "unreadable", None, None, None, None)
        )
        for path, content in data.chosen_images.items()
    ]
    assert_rows([row[:6] for row in rows], expected)
    features = {
        path: plain.base_features(path, content)
        for path, content in data.packable.items()
    }
    assert_packed(
        output, [row for row in rows if row.shard], "train-%05d.tfrecord", 128, features
    )


def test_images_to_tfrecords_with_backgrounds(spark, data, output):
    rows = packing.images_to_tfrecords_with_backgrounds(
        spark, data.path, output
    ).collect()

    expected, features = [], {}
    for path, content in data.packable.items():
        bg_path = path.replace("_rgb", "_empty_rgb")
        bg_content = data.images.get(bg_path)
        features[path] = (
            plain.base_features(path, content)
            | plain.constant_features(["rig=a=b", "image/format=JPG"])
            | plain.background_features(bg_path, bg_content)
        )
        background = (
            (None, None, None)
            if bg_content is None
            else (bg_path, plain.md5(bg_content), 1003)
        )
        expected.append(
            (path, plain.md5(content), *background, "a=b", "JPG", len(features[path]))
        )
    assert_rows([row[:8] for row in rows], expected)
    assert_packed(output, rows, "train-%05d.tfrecord", 128, features)


def expected_run_features(run, images):
    features = {}
    for path, content in images.items():
        if (
            path.startswith(run["input_dir"].rstrip("/") + "/")
            and plain.is_jpeg_name(path)
            and value_or_default(run["file_filter"], "") in path
            and value_or_default(run["file_blacklist"], "_empty_") not in path
            and plain.parse_jpeg_header(content)
        ):
            features[path] = plain.base_features(
                path, content, value_or_default(run["image_class"], 1002)
            )
            features[path] |= plain.constant_features(run["extra_args"])
            remap = value_or_default(run["background_remap"], "_rgb:_empty_rgb").split(
                ":"
            )
            if run["include_background"] and len(remap) == 2 and remap[0]:
                bg_path = path.replace(*remap)
                label = value_or_default(run["background_class"], 1003)
                features[path] |= plain.background_features(
                    bg_path, images.get(bg_path), label
                )
    return features


def test_pack_all_runs(spark, data, output):
    by_run = group(
        packing.pack_all_runs(spark, data.path, output).collect(), lambda r: r.run_id
    )

    for run in data.rows("pack_runs"):
        run_id = run["run_id"]
        shard_size = value_or_default(run["shard_size"], 1)
        rows = by_run.pop(run_id, [])
        report = json.loads((output / f"run_{run_id}.report.json").read_text())
        if not run["input_dir"] or shard_size < 1:
            assert rows == [] and report["outcome"].startswith("refused")
            continue
        features = expected_run_features(run, data.images)
        expected = [
            (
                path,
                plain.value(image_features, plain.LABEL, "int64"),
                plain.value(image_features, "image/class/bg_label", "int64"),
                plain.text(image_features, "image/bg_filename"),
                len(image_features),
            )
            for path, image_features in features.items()
        ]
        assert_rows([row[1:6] for row in rows], expected)
        assert report.get("inputs", {}).get("ok", 0) == len(rows)
        name_pattern = value_or_default(run["prefix"], "") + "%05d.tfrecord"
        assert_packed(
            output / f"run_{run_id}", rows, name_pattern, shard_size, features
        )
    assert by_run == {}


def test_pack_new_images(spark, data, output):
    rows = packing.pack_new_images(spark, data.path, output).collect()

    packed_paths = {
        source
        for manifest in data.manifests.values()
        if manifest
        for source in manifest[3]
    }
    new_images = {
        path: content
        for path, content in data.packable.items()
        if path not in packed_paths
    }
    expected = [
        (path, *plain.parse_jpeg_header(content)[:2], plain.md5(content))
        for path, content in new_images.items()
    ]
    assert_rows([row[:4] for row in rows], expected)
    features = {
        path: plain.base_features(path, content) for path, content in new_images.items()
    }
    assert_packed(output, rows, "new-%05d.tfrecord", 128, features)


def test_hdr_to_tfrecords(spark, data, output, tmp_path):
    rows = packing.hdr_to_tfrecords(spark, data.path, output).collect()

    images = {name: data.pictures[path] for name, path in data.conversions.items()}
    bg_paths = {
        name: name.replace("_rgb", "_empty_rgb")
        for name in images
        if "_empty_" not in name
    }
    expected = [
        (name, *images[name].shape[1::-1], bg_path if bg_path in images else None)
        for name, bg_path in bg_paths.items()
    ]
    assert_rows([row[:4] for row in rows], expected)
    assert_full_shards(rows, "train-%05d.tfrecord", 128)
    for row, record in zip(
        rows, read_written_records(output, rows, lambda row: row.filename)
    ):
        background = plain.background_features(row.bg_filename, row.bg_jpeg)
        assert (
            plain.parse_features(record)
            == plain.base_features(row.filename, row.jpeg) | background
        )
    image_pairs = [(row.jpeg, images[row.filename]) for row in rows]
    image_pairs += [
        (row.bg_jpeg, images[row.bg_filename]) for row in rows if row.bg_filename
    ]
    assert_jpegs_match(spark, tmp_path / "seen", image_pairs)


def test_images_to_class_dirs(spark, data, output):
    rows = packing.images_to_class_dirs(spark, data.path, output).collect()

    listing = data.listing("image_files")
    expected = [
        (
            path,
            data.folder_labels[folder],
            *plain.parse_jpeg_header(content)[:2],
            plain.md5(content),
        )
        for path, content in data.packable.items()
        if (folder := listing[path]["folder"]) in data.folder_labels
    ]
    assert_rows([row[:2] + row[4:] for row in rows], expected)
    assert_class_files(rows)
    files = read_tree(output)
    assert len(files) == len(rows)
    for row in rows:
        ((_, _, record),) = plain.frames(files[row.out_path])
        expected_features = plain.base_features(
            row.rel_path, data.images[row.rel_path], row.class_id
        )
        assert plain.parse_features(record) == expected_features


def test_probe_jpeg(spark, data):
    def probe(content):
        if header := plain.parse_jpeg_header(content):
            return "ok", *header
        if content is None:
            return "no_content", *[None] * 4
        return "bad_header" if content[:2] == b"\xff\xd8" else "not_jpeg", *[None] * 4

    expected = [
        (path, *probe(content))
        for path, content in data.images.items()
        if plain.is_jpeg_name(path)
    ]
    assert_rows(packing.probe_jpeg(spark, data.path), expected)


def test_background_coverage(spark, data):
    bg_paths = {path: path.replace("_rgb", "_empty_rgb") for path in data.packable}
    referenced_paths = set(bg_paths.values())

    def classify(path):
        if path not in bg_paths:
            return (
                "orphan"
                if "_empty_rgb" in path and path not in referenced_paths
                else None
            )
        if bg_paths[path] == path:
            return "self"
        if data.images.get(bg_paths[path]) is None:
            return "missing"
        header, bg_header = (
            plain.parse_jpeg_header(data.images[p]) for p in (path, bg_paths[path])
        )
        return (
            "broken"
            if bg_header is None
            else "paired" if header[:2] == bg_header[:2] else "other_size"
        )

    listing = data.listing("image_files")
    expected = []
    folders = group(
        filter(plain.is_jpeg_name, listing), lambda path: listing[path]["folder"] or ""
    )
    for folder, paths in folders.items():
        counts = Counter(map(classify, paths))
        status_counts = [
            counts[status]
            for status in ("self", "missing", "broken", "other_size", "paired")
        ]
        expected.append((folder, sum(status_counts), *status_counts, counts["orphan"]))
    assert_rows(packing.background_coverage(spark, data.path), expected)


def test_export_and_scan_tree(spark, data, output):
    actual = packing.export_and_scan_tree(spark, data.path, output)

    files = {
        path: content for path, content in data.images.items() if content is not None
    }
    assert_rows(
        actual,
        [(p, plain.extension(p), len(c), plain.md5(c)) for p, c in files.items()],
    )
    assert read_tree(output) == files


def test_pack_several_roots(spark, data, output):
    rows = packing.pack_several_roots(spark, data.path, output).collect()

    roots = {
        "gs://captures/site-a": data.images,
        "/mnt/site-b/jpeg": data.files("converted_files"),
    }
    files = {
        f"{root}/{path}": content
        for root in roots
        for path, content in roots[root].items()
    }
    expected, features = [], {}
    for path, content in files.items():
        if (
            plain.is_jpeg_name(path)
            and "_empty_" not in path
            and plain.parse_jpeg_header(content)
        ):
            bg_path = path.replace("_rgb", "_empty_rgb")
            bg_md5 = plain.md5(files.get(bg_path))
            size = plain.parse_jpeg_header(content)[:2]
            expected.append(
                (path, *size, plain.md5(content), bg_md5 and bg_path, bg_md5)
            )
            features[path] = plain.base_features(path, content)
            features[path] |= plain.background_features(bg_path, files.get(bg_path))
    assert_rows([row[:-2] for row in rows], expected)
    assert_full_shards(rows, "train-%05d.tfrecord", 128)
    records = read_written_records(output, rows, lambda row: row.filename)
    assert list(map(plain.parse_features, records)) == [
        features[row.filename] for row in rows
    ]
