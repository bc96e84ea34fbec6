"""Test manifest queries against brute-force reference implementations."""

from collections import Counter

from shardwright.queries import manifests
from tests import plain
from tests.model import assert_rows, group
from tests.samples import read_tree


def listed(data):
    return [
        (path, pos, source, *manifest[:3])
        for path, manifest in data.manifests.items()
        if manifest
        for pos, source in enumerate(manifest[3])
    ]


def expected_manifest_path(path):
    return plain.stem(path) + ".metadata"


def test_read_manifests(spark, data):
    source_counts = Counter(row[2] for row in listed(data))
    expected = [(*row, source_counts[row[2]]) for row in listed(data)]
    assert_rows(manifests.read_manifests(spark, data.path), expected)


def test_trace_record_origins(spark, data):
    def trace_origin(path):
        for hops in range(len(data.manifests) + 1):
            manifest = plain.is_shard(path) and data.manifests.get(
                expected_manifest_path(path)
            )
            if not (manifest and manifest[3]):
                return path, hops
            path = manifest[3][0]
        return None, None

    expected = [(*row[:3], *trace_origin(row[2])) for row in listed(data)]
    assert_rows(manifests.trace_record_origins(spark, data.path), expected)


def test_audit_manifests(spark, data):
    def get_manifest_summary(path):
        manifest = data.manifests.get(path)
        return (
            (manifest[1], manifest[2], len(manifest[3]))
            if manifest
            else (None, None, None)
        )

    intact_counts = Counter(record.path for record in data.records)
    orphans = data.manifests.keys() - set(map(expected_manifest_path, data.shards))
    expected = [
        (path, "orphan", None, *get_manifest_summary(path)[1:]) for path in orphans
    ]
    for path, content in data.shards.items():
        record_file, num_files, n_listed = get_manifest_summary(
            expected_manifest_path(path)
        )
        error_flags = {
            "no_manifest": expected_manifest_path(path) not in data.manifests,
            "bad_manifest": record_file is None,
            "no_content": content is None,
            "list_differs": n_listed != num_files,
            "count_differs": intact_counts[path] != num_files,
            "name_differs": record_file != path,
        }
        status = next(filter(error_flags.get, error_flags), "ok")
        expected.append(
            (
                path,
                status,
                None if content is None else intact_counts[path],
                num_files,
                n_listed,
            )
        )
    assert_rows(manifests.audit_manifests(spark, data.path), expected)


def test_restore_manifests(spark, data, output):
    result_df = manifests.restore_manifests(spark, data.path, output)

    expected = {}
    for path, records in group(data.records, lambda record: record.path).items():
        if not data.manifests.get(expected_manifest_path(path)):
            filenames = [
                "" if "\n" in (record.filename or "\n") else record.filename
                for record in records
            ]
            text = plain.manifest_text(path, filenames)
            expected[expected_manifest_path(path)] = (
                path,
                expected_manifest_path(path),
                len(records),
                text,
            )
    assert_rows(result_df, expected.values())
    assert read_tree(output) == {
        path: row[-1].encode() for path, row in expected.items()
    }
