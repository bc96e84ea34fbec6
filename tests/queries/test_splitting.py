"""Test splitting queries and their output files against brute-force reference implementations."""

import re
from collections import Counter

from shardwright.queries import splitting
from tests import plain
from tests.model import assert_class_files, assert_rows, group
from tests.samples import read_tree


def assert_split(output, rows, records, start_indices=None):
    """Assert that each record has its own file in its class directory, in source order."""
    assert_rows(
        [row[:3] for row in rows],
        [(record.path, record.index, record.label) for record in records],
    )
    assert_class_files(rows, start_indices)
    for source_rows in group(
        sorted(rows), lambda row: (row.rel_path, row.class_id)
    ).values():
        assert source_rows == sorted(source_rows, key=lambda row: row.class_idx)
    frames = {record[:2]: plain.frame(record.data) for record in records}
    assert read_tree(output) == {row.out_path: frames[row[:2]] for row in rows}


def test_split_by_class(spark, data, output):
    rows = splitting.split_by_class(spark, data.path, output).collect()

    assert_split(output, rows, data.labelled)
    expected = [(*r[:2], len(r.features), plain.md5(r.image)) for r in data.labelled]
    assert_rows([row[:2] + row[5:] for row in rows], expected)


def test_split_selected_classes(spark, data, output):
    rows = splitting.split_selected_classes(spark, data.path, output).collect()

    selected = [
        r for r in data.labelled if r.label in (1, 2, 3, 4, 5, -7, *range(1000, 1011))
    ]
    assert_split(output, rows, selected)
    assert_rows(
        [row[:2] + row[5:] for row in rows],
        [(*r[:2], plain.md5(r.image)) for r in selected],
    )


def test_split_into_class_shards(spark, data, output):
    rows = splitting.split_into_class_shards(spark, data.path, output)

    files, expected = {}, []
    for label, records in group(data.labelled, lambda record: record.label).items():
        for start in range(0, len(records), 64):
            path = f"class_{label:05d}/{start // 64:05d}.tfrecord"
            batch = records[start : start + 64]
            files[path] = b"".join(plain.frame(record.data) for record in batch)
            expected.append(
                (path, label, len(batch), len(files[path]), plain.md5(files[path]))
            )
    assert_rows(rows, expected)
    assert read_tree(output) == files


def test_append_to_class_dirs(spark, data, output):
    rows = splitting.append_to_class_dirs(spark, data.path, output).collect()

    paths = "\n".join(data.files("class_files"))
    start_indices = {}
    for label in {record.label for record in data.labelled}:
        used_indices = re.findall(
            rf"^class_{label:05d}/([0-9]{{1,18}})\.tfrecord$", paths, re.MULTILINE
        )
        start_indices[label] = max(map(int, used_indices), default=-1) + 1
    assert {(row.class_id, row.first_free) for row in rows} == set(
        start_indices.items()
    )
    assert_split(output / "classes", rows, data.labelled, start_indices)


def test_refile_class_dirs(spark, data, output):
    rows = splitting.refile_class_dirs(spark, data.path, output)

    sources = data.files("class_files")
    files = {}
    expected = []
    next_index = Counter()
    for path in (
        p
        for p in sources
        if plain.is_shard(p) or plain.parse_folder_class(p) is not None
    ):
        for index, (_, _, record) in enumerate(plain.frames(sources[path])):
            label = plain.value(plain.parse_features(record), plain.LABEL, "int64")
            if label is not None:
                out_path = f"class_{label:05d}/{next_index[label]:05d}.tfrecord"
                expected.append(
                    (
                        path,
                        index,
                        plain.parse_folder_class(path),
                        label,
                        next_index[label],
                        out_path,
                    )
                )
                files[out_path] = plain.frame(record)
                next_index[label] += 1
    assert_rows(rows, expected)
    assert read_tree(output) == files
