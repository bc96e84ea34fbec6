"""Test merge queries and their output files against brute-force reference implementations."""

import json
from collections import Counter

import pytest

from shardwright.queries import merging
from tests import plain
from tests.model import (
    assert_balanced,
    assert_full_shards,
    assert_interleaved,
    assert_rows,
    value_or_default,
    group,
    read_written_records,
)
from tests.samples import read_tree


def assert_merged(data, output, draws, classes, quota, name_template, shard_size):
    assert_balanced(draws, classes, quota, lambda row: row.rel_path)
    copied = [row for row in draws if data.first_records[row.rel_path] is not None]
    skipped = [row for row in draws if data.first_records[row.rel_path] is None]
    assert all(
        (row.record_md5, row.shard, row.pos) == (None, None, None) for row in skipped
    )
    assert_full_shards(copied, name_template, shard_size)
    for row, record in zip(
        copied, read_written_records(output, copied, lambda row: row.rel_path)
    ):
        assert (record, row.record_md5) == (
            data.first_records[row.rel_path],
            plain.md5(record),
        )


def assert_filled_in_order(draws):
    assert_interleaved(draws)
    positions = [
        (row.shard, row.pos)
        for row in sorted(draws, key=lambda row: row.seq)
        if row.shard
    ]
    assert positions == sorted(positions)


def test_balanced_merge(spark, data, output):
    draws = merging.balanced_merge(spark, data.path, output).collect()

    assert_merged(data, output, draws, data.classes, 1000, "train-%05d", 128)
    assert_filled_in_order(draws)


def test_balanced_merge_selected_classes(spark, data, output):
    draws = merging.balanced_merge_selected_classes(spark, data.path, output).collect()

    predicate = plain.class_filter("0-5,-7,12,1000-1003")
    classes = {
        class_id: files
        for class_id, files in data.classes.items()
        if predicate(class_id)
    }
    quota = max(map(len, classes.values()), default=0)
    assert_merged(data, output, draws, classes, quota, "full-%05d", 128)
    assert_filled_in_order(draws)


def test_merge_all_runs(spark, data, output):
    by_run = group(
        merging.merge_all_runs(spark, data.path, output).collect(), lambda r: r.run_id
    )

    for run in data.rows("merge_runs"):
        run_id, predicate = run["run_id"], plain.class_filter(run["class_filter"])
        draws = by_run.pop(run_id, [])
        classes = {
            class_id: files
            for class_id, files in data.classes.items()
            if predicate and predicate(class_id)
        }
        quota = max(value_or_default(run["max_count"], 1000), 1)
        shard_size = max(value_or_default(run["shard_size"], 1), 1)
        name_template = value_or_default(run["prefix"], "") + "%05d"
        assert_merged(
            data,
            output / f"run_{run_id}",
            draws,
            classes,
            quota,
            name_template,
            shard_size,
        )
        report = json.loads((output / f"run_{run_id}.report.json").read_text())
        assert report["outcome"] == ("ok" if predicate else "refused_class_filter")
        assert sum(report.get("inputs", {}).values()) == len(draws)
    assert by_run == {}


def test_rebalance_shards(spark, data, output):
    draws = merging.rebalance_shards(spark, data.path, output).collect()

    records = {
        record[:2]: record
        for record in data.labelled
        if -(2**31) <= record.label < 2**31
    }
    keys_by_class = group(records, lambda key: records[key].label)
    assert_balanced(
        draws, keys_by_class, 1000, lambda row: (row.rel_path, row.record_idx)
    )
    assert_filled_in_order(draws)
    assert_full_shards(draws, "train-%05d", 128)
    for row, written in zip(
        draws, read_written_records(output, draws, lambda row: row.rel_path)
    ):
        source = records[row.rel_path, row.record_idx]
        assert (written, row.image_md5) == (source.data, plain.md5(source.image))


def test_hdr_to_balanced_shards(spark, data, output):
    draws = merging.hdr_to_balanced_shards(spark, data.path, output).collect()

    listing, labels = data.listing("hdr_files"), {}
    for jpeg_path, hdr_path in data.conversions.items():
        label = data.folder_labels.get(listing[hdr_path]["folder"])
        if "_empty_" not in jpeg_path and plain.parse_int32(str(label)) is not None:
            labels[jpeg_path] = label
    assert_balanced(draws, group(labels, labels.get), 1000, lambda row: row.filename)
    assert_full_shards(draws, "train-%05d", 128)
    for shard, rows in group(draws, lambda row: row.shard).items():
        frames = plain.frames((output / "shards" / shard).read_bytes())
        _, _, count, _ = plain.manifest(
            (output / "shards" / f"{shard}.metadata").read_bytes()
        )
        assert count == len(frames) == len(rows)
        for row in rows:
            jpeg = (output / "work" / "jpeg" / row.filename).read_bytes()
            expected_features = plain.base_features(row.filename, jpeg, row.class_id)
            assert plain.parse_features(frames[row.pos][2]) == expected_features
            assert (row.height, row.width, 3) == data.pictures[
                data.conversions[row.filename]
            ].shape


def test_class_dirs_to_table(spark, data, output):
    expected = []
    for class_id, files in data.classes.items():
        for path, content in files.items():
            fallback_frame = (0, "no_content" if content is None else "empty", None)
            _, status, record = [*plain.frames(content), fallback_frame][0]
            length = None if record is None else len(record)
            expected.append((path, class_id, status, length, plain.md5(record)))
    assert_rows(merging.class_dirs_to_table(spark, data.path, output), expected)


def test_audit_class_dirs(spark, data):
    def get_status_index(class_id, record):
        features = plain.parse_features(record)
        label = plain.value(features, plain.LABEL, "int64")
        conditions = [
            record is None,
            features is None,
            label is None,
            label != class_id,
            True,
        ]
        return conditions.index(True)

    expected = []
    for class_id, files in data.classes.items():
        counts = Counter(
            get_status_index(class_id, data.first_records[path]) for path in files
        )
        extra_statuses = [
            status
            for content in files.values()
            for _, status, _ in plain.frames(content)[1:]
        ]
        expected.append(
            (
                class_id,
                len(files),
                *(counts[n] for n in range(5)),
                extra_statuses.count("intact"),
            )
        )
    assert_rows(merging.audit_class_dirs(spark, data.path), expected)


def test_approx_record_sizes(spark, data):
    rows = {
        row.class_id: row
        for row in merging.approx_record_sizes(spark, data.path).collect()
    }

    for class_id, files in data.classes.items():
        sizes = [
            len(data.first_records[p])
            for p in files
            if data.first_records[p] is not None
        ]
        if sizes:
            row = rows.pop(class_id)
            assert row[1:4] == (len(sizes), sum(sizes), max(sizes))
            for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
                assert estimate in sizes
                assert sum(size < estimate for size in sizes) <= (
                    quantile + 0.005
                ) * len(sizes)
                assert sum(size <= estimate for size in sizes) >= (
                    quantile - 0.005
                ) * len(sizes)
    assert rows == {}


def test_class_inventory(spark, data):
    listing = data.listing("class_files")
    expected = []
    for class_id, files in data.classes.items():
        n_folders = len({path.split("/")[0] for path in files})
        n_bytes = sum(listing[path]["size_bytes"] for path in files)
        n_files = len(files)
        expected.append(
            (
                class_id,
                n_files,
                n_folders,
                n_bytes,
                *divmod(1000, n_files),
                max(n_files - 1000, 0),
            )
        )
    assert_rows(merging.class_inventory(spark, data.path), expected)


def test_filter_classes(spark, data):
    expected = []
    for run in data.rows("merge_runs"):
        if predicate := plain.class_filter(run["class_filter"]):
            selected_ids = list(filter(predicate, data.classes))
            n_files = sum(len(data.classes[class_id]) for class_id in selected_ids)
            bounds = min(selected_ids, default=None), max(selected_ids, default=None)
            expected.append((run["run_id"], True, len(selected_ids), n_files, *bounds))
        else:
            expected.append((run["run_id"], False, None, None, None, None))
    assert_rows(merging.filter_classes(spark, data.path), expected)


def test_forecast_merge_runs(spark, data):
    rows = {
        row.run_id: row
        for row in merging.forecast_merge_runs(spark, data.path).collect()
    }

    for run in data.rows("merge_runs"):
        predicate = plain.class_filter(run["class_filter"])
        classes = [
            files
            for class_id, files in data.classes.items()
            if predicate and predicate(class_id)
        ]
        row, quota = rows.pop(run["run_id"]), max(
            value_or_default(run["max_count"], 1000), 1
        )
        outcome = (
            "ok" if classes else "no_classes" if predicate else "refused_class_filter"
        )
        assert row.outcome == outcome
        weighted_sizes = [
            (quota / len(files), len(plain.frame(data.first_records[path])))
            for files in classes
            for path in files
            if data.first_records[path] is not None
        ]
        totals = sum(weight for weight, _ in weighted_sizes), sum(
            weight * size for weight, size in weighted_sizes
        )
        assert row[2:6] == pytest.approx(
            (len(classes), len(classes) * quota, *totals), abs=0.501
        )
        assert row.expected_shards == -(
            -row.expected_records // max(run["shard_size"] or 1, 1)
        )
    assert rows == {}


def test_replay_merge_manifests(spark, data, output):
    result_df = merging.replay_merge_manifests(spark, data.path, output)

    stored_files = data.files("shard_files")
    expected_files = {}
    expected = []
    for path, manifest in data.manifests.items():
        sources, shard = manifest and manifest[3], path.removesuffix(".metadata")
        if not (
            sources and all(map(plain.is_shard, sources)) and shard.rpartition("/")[2]
        ):
            continue
        copied = [
            source
            for source in sources
            if plain.first_record(stored_files.get(source)) is not None
        ]
        content = b"".join(
            plain.frame(plain.first_record(stored_files[source])) for source in copied
        )
        if copied:
            expected_files |= {
                shard: content,
                path: plain.manifest_text(shard, copied).encode(),
            }
        status = {None: "recovered", content: "identical"}.get(
            stored_files.get(shard), "differs"
        )
        n_missing = len(sources) - len(copied)
        digest = plain.md5(content or None)
        expected.append(
            (
                shard,
                len(copied),
                n_missing,
                digest,
                "incomplete" if n_missing else status,
            )
        )
    assert_rows(result_df, expected)
    assert read_tree(output) == expected_files
