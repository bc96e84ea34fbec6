"""Test shard queries and their output files against brute-force reference implementations."""

from collections import Counter

import pytest
from pyspark.sql import Row

from shardwright.queries import shards
from tests import plain
from tests.model import assert_rows, group, read_written_records
from tests.plain import md5, text, value
from tests.samples import jpeg, read_tree

BG_IMAGE = "image/bg_encoded"
BG_LABEL = "image/class/bg_label"


def test_read_tfrecords(spark, data):
    expected = [
        (
            path,
            index,
            offset,
            state,
            None if record is None else len(record),
            md5(record),
        )
        for path, content in data.shards.items()
        for index, (offset, state, record) in enumerate(plain.frames(content))
    ]
    assert_rows(shards.read_tfrecords(spark, data.path), expected)


def test_decode_examples(spark, data):
    expected = []
    for record in data.examples:
        for name, (kind, values) in record.features.items():
            for pos, item in list(enumerate(values)) or [(-1, None)]:
                value_by_kind = {kind: md5(item) if kind == "bytes" else item}
                typed_values = [
                    value_by_kind.get(column) for column in ("int64", "float", "bytes")
                ]
                expected.append((*record[:2], name, pos, kind, *typed_values))
    assert_rows(shards.decode_examples(spark, data.path), expected)


def test_decode_image_examples(spark, data, output):
    expected = [
        (
            *record[:2],
            record.filename,
            *(
                value(record.features, f"image/{n}", "int64")
                for n in ("width", "height", "channels")
            ),
            *(
                text(record.features, f"image/{name}")
                for name in ("colorspace", "format")
            ),
            record.label,
            md5(record.image),
            text(record.features, "image/bg_filename"),
            value(record.features, BG_LABEL, "int64"),
            md5(value(record.features, BG_IMAGE, "bytes")),
        )
        for record in data.examples
    ]
    assert_rows(shards.decode_image_examples(spark, data.path, output), expected)


def test_compact_shards(spark, data, output):
    rows = shards.compact_shards(spark, data.path, output)

    files, expected = {}, []
    for start in range(0, len(data.records), 128):
        name, batch = f"all-{start // 128:05d}", data.records[start : start + 128]
        shard, sources = f"{name}.tfrecord", [record.path for record in batch]
        files[shard] = b"".join(plain.frame(record.data) for record in batch)
        files[f"{name}.metadata"] = plain.manifest_text(shard, sources).encode()
        lines = "".join(f"{source}\n" for source in sources).encode()
        expected.append(
            (shard, len(batch), len(files[shard]), md5(files[shard]), md5(lines))
        )
    assert_rows(rows, expected)
    assert read_tree(output) == files


def assert_shards_rewritten(output, records, transform):
    """Assert that each output shard has its Examples in order, with features from ``transform``."""
    files = read_tree(output)
    for path, shard_records in group(records, lambda record: record.path).items():
        for record, (_, _, written) in zip(
            shard_records, plain.frames(files.pop(path)), strict=True
        ):
            assert_rows(
                list(plain.parse_features(written).items()), transform(record).items()
            )
    assert list(files) == []


def reindex_records(records):
    return [
        pair
        for shard_records in group(records, lambda r: r.path).values()
        for pair in enumerate(shard_records)
    ]


def test_tag_shards(spark, data, output):
    rows = shards.tag_shards(spark, data.path, output)

    tags = plain.constant_features(["split=val", "rule=w=2h", "blank="])
    expected = [
        (
            *r[:2],
            pos,
            len(tags.keys() & r.features),
            len(r.features | tags),
            r.label,
            md5(r.image),
        )
        for pos, r in reindex_records(data.examples)
    ]
    assert_rows(rows, expected)
    assert_shards_rewritten(
        output, data.examples, lambda record: record.features | tags
    )


def test_add_backgrounds_to_shards(spark, data, output):
    rows = shards.add_backgrounds_to_shards(spark, data.path, output)

    def resolve_background(record):
        if value(record.features, BG_IMAGE, "bytes") is not None:
            return "kept", record.features
        bg_path = record.filename and record.filename.replace("_rgb", "_empty_rgb")
        bg_features = plain.background_features(bg_path, data.images.get(bg_path))
        return "added" if bg_features else "not_found", record.features | bg_features

    expected = []
    for pos, record in reindex_records(data.examples):
        action, features = resolve_background(record)
        background = value(features, BG_LABEL, "int64"), md5(
            value(features, BG_IMAGE, "bytes")
        )
        expected.append((*record[:2], pos, action, *background))
    assert_rows(rows, expected)
    assert_shards_rewritten(
        output, data.examples, lambda record: resolve_background(record)[1]
    )


def test_unpack_images(spark, data, output):
    rows = shards.unpack_images(spark, data.path, output)

    files, expected = {}, []
    for record in data.examples:
        for role, name in (("image", "image/encoded"), ("background", BG_IMAGE)):
            if (content := value(record.features, name, "bytes")) is not None:
                path = f"{record.path}/{record.index:05d}_{role}.jpeg"
                files[path] = content
                expected.append(
                    (*record[:2], role, path, record.label, len(content), md5(content))
                )
    assert_rows(rows, expected)
    assert read_tree(output) == files


def test_verify_shards(spark, data):
    by_shard = group(data.records, lambda record: record.path)
    expected = []
    for path, content in data.shards.items():
        states, records = [
            state for _, state, _ in plain.frames(content)
        ], by_shard.get(path, [])
        end_state = next(
            (state for state in states if state in ("truncated", "bad_length")), "clean"
        )
        n_examples = sum(record.features is not None for record in records)
        n_labelled = sum(record.label is not None for record in records)
        counts = len(records), states.count("bad_data"), n_examples, n_labelled
        if content is None:
            expected.append((path, "no_content", *counts, None, False))
        else:
            lost_bytes = len(content) - sum(len(record.data) + 16 for record in records)
            expected.append(
                (path, end_state, *counts, lost_bytes, 0 < n_labelled == len(states))
            )
    assert_rows(shards.verify_shards(spark, data.path), expected)


def test_feature_census(spark, data):
    occurrences = [
        (name, kind, r.path, len(v))
        for r in data.examples
        for name, (kind, v) in r.features.items()
    ]
    expected = []
    for key, entries in group(occurrences, lambda entry: entry[:2]).items():
        _, _, paths, lengths = zip(*entries)
        expected.append(
            (
                *key,
                len(entries),
                len(set(paths)),
                min(lengths),
                max(lengths),
                sum(lengths),
            )
        )
    assert_rows(shards.feature_census(spark, data.path), expected)


def test_shard_class_mix(spark, data):
    listing = data.listing("shard_files")
    expected = []
    n_classes = Counter(
        path for path, _ in {(record.path, record.label) for record in data.labelled}
    )
    for folder, records in group(
        data.labelled, lambda r: listing[r.path]["folder"] or ""
    ).items():
        for label, class_records in group(records, lambda record: record.label).items():
            counts = Counter(record.path for record in class_records)
            shard_stats = (
                len(counts),
                sum(n_classes[path] == 1 for path in counts),
                max(counts.values()),
            )
            expected.append(
                (
                    folder,
                    label,
                    len(class_records),
                    *shard_stats,
                    len(class_records) / len(records),
                )
            )
    assert_rows(shards.shard_class_mix(spark, data.path), expected)


def test_approx_images_per_class(spark, data):
    rows = shards.approx_images_per_class(spark, data.path).collect()

    by_class = group(
        (r for r in data.labelled if r.image is not None), lambda record: record.label
    )
    assert_rows(
        [row[:2] for row in rows],
        [(label, len(records)) for label, records in by_class.items()],
    )
    for row in rows:
        n_distinct = len({record.image for record in by_class[row.class_id]})
        assert 1 <= row.approx_images <= row.n_records
        assert row.approx_images == pytest.approx(n_distinct, rel=0.05, abs=2)


def find_schema_violations(record):
    required = {
        name: kind for name, (kind, _) in plain.base_features("", jpeg()).items()
    }
    background = {
        name: kind for name, (kind, _) in plain.background_features("", b"").items()
    }
    if background.keys() & record.features:
        required |= background
    header = plain.parse_jpeg_header(record.image)
    dimensions = dict(zip(("image/width", "image/height"), header or ()))
    for name, expected_kind in required.items():
        kind, values = record.features.get(name, (None, None))
        if kind != expected_kind:
            yield name, "missing" if kind is None else "wrong_kind"
        elif not values:
            yield name, "empty"
        elif name == "image/encoded" and header is None:
            yield name, "unreadable"
        elif dimensions.get(name, values[0]) != values[0]:
            yield name, "mismatch"


def test_audit_image_examples(spark, data):
    expected = [
        (*record[:2], *violation)
        for record in data.examples
        for violation in find_schema_violations(record)
    ]
    assert_rows(shards.audit_image_examples(spark, data.path), expected)


def test_audit_packed_sources(spark, data):
    def get_status_index(record):
        current = data.images.get(record.filename)
        is_incomplete = None in (
            record.filename,
            record.image,
        )
        is_source_missing = record.filename not in data.images
        return [
            is_incomplete,
            is_source_missing,
            current is None,
            current != record.image,
            True,
        ].index(True)

    expected = []
    for path, records in group(data.examples, lambda record: record.path).items():
        counts = Counter(map(get_status_index, records))
        expected.append((path, len(records), *(counts[n] for n in range(5))))
    assert_rows(shards.audit_packed_sources(spark, data.path), expected)


def test_run_report(spark, data):
    def classify(is_selected, content, is_readable):
        if not is_selected:
            return "ignored"
        return (
            "no_content" if content is None else "ok" if is_readable else "unreadable"
        )

    counts = Counter()
    for path, content in data.files("hdr_files").items():
        is_hdr = plain.extension(path) == ".hdr"
        counts["convert", classify(is_hdr, content, path in data.pictures)] += 1
    for path, content in data.images.items():
        outcome = classify(plain.is_jpeg_name(path), content, path in data.packable)
        counts[
            "pack",
            "excluded" if outcome != "ignored" and "_empty_" in path else outcome,
        ] += 1
    for path, content in data.files("class_files").items():
        is_readable = data.first_records[path] is not None
        counts[
            "merge",
            classify(plain.parse_folder_class(path) is not None, content, is_readable),
        ] += 1
    for path, content in data.files("shard_files").items():
        if (outcome := classify(plain.is_shard(path), content, True)) != "ok":
            counts["split", outcome] += 1
        else:
            counts.update(
                ("split", state)
                for _, state, _ in plain.frames(content)
                if state != "intact"
            )
    for record in data.records:
        outcome = "not_example" if record.features is None else "no_label"
        counts["split", outcome if record.label is None else "ok"] += 1
    assert_rows(
        shards.run_report(spark, data.path), [(*key, n) for key, n in counts.items()]
    )


def test_repack_changed_images(spark, data, output):
    rows = sorted(shards.repack_changed_images(spark, data.path, output).collect())

    def get_updates(record):
        content = data.images.get(record.filename)
        if record.image in (None, content) or not plain.parse_jpeg_header(content):
            return {}
        base = plain.base_features("", content)
        return {
            name: base[name]
            for name in ("image/encoded", "image/width", "image/height")
        }

    stale_shards = {record.path for record in data.examples if get_updates(record)}
    records_to_rewrite = [
        record for record in data.records if record.path in stale_shards
    ]
    assert [row[:2] for row in rows] == [record[:2] for record in records_to_rewrite]
    assert rows == sorted(rows, key=lambda row: (row.rel_path, row.pos))
    locations = [Row(shard=row.rel_path, pos=row.pos) for row in rows]
    for row, old, new in zip(
        rows, records_to_rewrite, read_written_records(output, locations)
    ):
        actual = plain.parse_features(new)
        assert (
            actual == old.features | get_updates(old)
            if get_updates(old)
            else new == old.data
        )
        names = plain.LABEL, "image/width", "image/height"
        assert row[3:] == (
            "repacked" if get_updates(old) else "copied",
            *(plain.value(actual, name, "int64") for name in names),
            plain.md5(plain.value(actual, "image/encoded", "bytes")),
        )
