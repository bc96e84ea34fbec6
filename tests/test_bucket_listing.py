"""Tests for paginated bucket listing: each key once, no object reads, and bounded memory."""

import random
import sys
import tracemalloc
from bisect import bisect_right
from collections import Counter
from datetime import UTC, datetime
from functools import partial
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PySparkException

from shardwright import buckets
from shardwright.cli import main
from shardwright.functions.paths import is_class_folder
from shardwright.plans import merge
from shardwright.plans.inventory import inventory_bucket
from shardwright.sources import listing
from shardwright.sources.trees import scan_class_dirs, scan_files, scan_inventory
from shardwright.storage import Folder
from tests import plain, samples
from tests.buckets import in_bucket
from tests.model import assert_rows
from tests.samples import read_tree, write_tree

ADJACENT_KEYS = [
    "classes",
    "classes.txt",
    "classes/",
    "classes/marker/",
    "classes0",
    "classes2/a",
]


def make_pager(sizes, page_size, on_page=lambda keys: None):
    """Build a pager over ``sizes``. An empty page follows each page, as real services allow."""
    keys = sorted(sizes, key=str.encode)

    def list_pages(bucket, prefix, after):
        assert bucket == "bucket"
        for start in range(bisect_right(keys, after), len(keys), page_size):
            page = [
                key for key in keys[start : start + page_size] if key.startswith(prefix)
            ]
            on_page(page)
            yield [(key, sizes[key], None) for key in page]
            yield []

    return list_pages


def make_list_only_folder(paths, page_size, on_page=lambda keys: None):
    """Return a bucket prefix that lists ``paths`` but raises if any object is opened."""

    def fail_on_open(uri):
        raise AssertionError(f"{uri} was opened")

    sizes = dict.fromkeys(ADJACENT_KEYS, 0) | {
        f"classes/{path}": len(path) % 3 for path in paths
    }
    return Folder(
        "GS://bucket//classes/", fail_on_open, make_pager(sizes, page_size, on_page)
    )


def simulate_listing(root, max_pages, enters=None):
    """Simulate Spark's listing passes; return the paths, pass count and max rows per key range."""
    paths, pending, num_passes, max_rows = [], [("", None)], 0, 0
    while pending:
        results = [
            list(listing._list_key_range(root, max_pages, *key_range, enters))
            for key_range in pending
        ]
        paths += [row[0] for rows in results for row in rows if row[2] is not None]
        pending = [row[:2] for rows in results for row in rows if row[2] is None]
        num_passes = num_passes + 1
        max_rows = max(max_rows, *map(len, results))
    return paths, num_passes, max_rows


@settings(deadline=None)
@given(
    st.sets(
        st.text("019az/._ Aé́漢￿😀\U0010ffff", min_size=1, max_size=6), max_size=80
    ),
    st.integers(1, 4),
    st.integers(1, 3),
)
def test_lists_each_key_exactly_once_for_any_page_size(names, page_size, max_pages):
    listed, _, _ = simulate_listing(make_list_only_folder(names, page_size), max_pages)

    assert sorted(listed) == sorted(name for name in names if not name.endswith("/"))


@pytest.mark.parametrize(
    "name_of",
    [
        lambda n: f"class_01002/{n:05d}.tfrecord",
        lambda n: f"class_{n % 3 and n % 40:05d}/{n // 3:05d}.tfrecord",
        lambda n: "deep/" * 100 + f"{n:09d}",
        lambda n: random.Random(n).randbytes(8).hex(),
    ],
    ids=["one folder", "a hot class", "long paths", "hashes"],
)
def test_large_prefix_is_partitioned_with_bounded_passes_and_requests(name_of):
    names = set(map(name_of, range(150_000)))
    requests = []

    listed, num_passes, max_rows = simulate_listing(
        make_list_only_folder(names, 100, requests.append), max_pages=20
    )

    assert len(listed) == len(names) and set(listed) == names
    assert num_passes <= 8 and max_rows < 2500
    assert len(requests) <= 3 * len(names) / 100


@settings(deadline=None, max_examples=300)
@given(
    st.sets(st.text("01a//.\U0010ffff", min_size=1, max_size=6), max_size=80),
    st.sets(st.text("01a/.", max_size=2)),
    st.integers(1, 4),
    st.integers(1, 3),
)
def test_folder_pruning_keeps_all_other_keys(names, excluded, page_size, max_pages):
    listed, _, _ = simulate_listing(
        make_list_only_folder(names, page_size),
        max_pages,
        lambda path: path not in excluded,
    )

    excluded_prefixes = tuple(f"{folder}/" for folder in excluded)
    assert sorted(listed) == sorted(
        n for n in names if not (n.startswith(excluded_prefixes) or n[-1] == "/")
    )


def test_excluded_class_costs_one_page_request():
    names = [f"class_{label:05d}/{n:05d}" for label in range(30) for n in range(2000)]
    root = make_list_only_folder(names, 100, (requests := []).append)

    listed, _, _ = simulate_listing(root, 1000, partial(is_class_folder, [(7, 8)]))

    assert listed == names[14_000:18_000]
    assert len(requests) <= len(listed) / 100 + 30 + 1


@pytest.mark.parametrize("class_filter", ["", "-7,1-12", "5-3", "999"])
def test_pruned_and_full_listings_return_same_class_files(
    spark, tmp_path, class_filter
):
    edge_cases = [
        "+0012/a",
        "class_-0007/a",
        "+0012/deeper/a",
        "4294967297/a",
        "class_12x/a",
    ]
    folder = write_tree(
        tmp_path, dict.fromkeys(edge_cases, b"") | samples.class_files()
    )

    pruned_df, full_df = (
        scan_class_dirs(spark, source, class_filter=class_filter).rows
        for source in (folder, scan_files(spark, folder))
    )

    assert_rows(pruned_df, full_df.collect())


def test_excluded_mounted_folder_is_never_opened(tmp_path, monkeypatch):
    root = Folder(
        write_tree(tmp_path, dict.fromkeys(["1/a", "1/deeper/b", "2/c", "logs/d"], b""))
    )
    opened, original_entries = [], root.entries
    monkeypatch.setattr(
        root,
        "entries",
        lambda path, n: opened.append(path) or original_entries(path, n),
    )

    listed = listing._list_breadth_first(
        root, 10, 10, "", True, partial(is_class_folder, [(1, 1)])
    )

    assert ([entry.rel_path for entry in listed], opened) == (["1/a"], ["", "1"])


def test_merge_paginates_only_selected_classes(spark, tmp_path):
    def assert_excluded_class_skipped(keys):
        assert "classes/2/5000" not in keys

    files = {f"{n}/0": samples.shard(samples.record(n, str(n))) for n in (1, 3)}
    write_tree(tmp_path / "bucket/classes", files)
    sizes = {f"classes/{path}": len(data) for path, data in files.items()}
    pager = make_pager(
        sizes | {f"classes/2/{n}": 1 for n in range(10_000)},
        10,
        assert_excluded_class_skipped,
    )
    bucket = Folder(in_bucket("gs://bucket/classes", tmp_path), pager=pager)

    merge.balanced_merge(
        spark, bucket, tmp_path / "mix", merge.MergeOptions("1,3", max_count=1)
    )

    merged = [
        data
        for path, data in read_tree(tmp_path / "mix").items()
        if plain.is_shard(path)
    ]
    assert sorted(merged) == sorted(files.values())


def test_key_range_listing_holds_one_page_in_memory():
    def list_pages(bucket, prefix, after):
        for start in range(0, 5000, 10):
            yield [(f"{n:0100d}", 1, None) for n in range(start, start + 10)]

    tracemalloc.start()
    rows = listing._list_key_range(
        Folder("s3://bucket", pager=list_pages), 1000, "", None
    )
    size_counts = Counter(size for _, _, size, _ in rows)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert size_counts == {1: 5000}
    assert peak < 5000 * 100 / 20


def test_rejects_out_of_order_keys():
    root = Folder("s3://bucket", pager=lambda *_: [[("b", 1, None)], [("a", 1, None)]])

    with pytest.raises(OSError, match="out of order"):
        simulate_listing(root, 10)


def test_inventory_retries_failed_pages_and_reads_no_objects(
    spark, tmp_path, monkeypatch, caplog
):
    def fail_on_first_attempt(keys):
        if "classes/12/7" in keys and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the page was lost")

    monkeypatch.setattr(listing, "PAGES_PER_VISIT", 20)
    caplog.set_level("INFO", "shardwright")
    paths = {*samples.class_files(), *(f"12/{n}" for n in range(300))}

    inventory_bucket(
        spark,
        make_list_only_folder(paths, 7, fail_on_first_attempt),
        tmp_path / "table",
    )

    inventory_df = spark.read.parquet(str(tmp_path / "table"))
    expected = [(path, len(path) % 3, plain.parse_folder_class(path)) for path in paths]
    assert_rows(inventory_df.select("rel_path", "size_bytes", "class_id"), expected)
    assert f"inventory: {len(paths)} ok" in caplog.text


@pytest.mark.parametrize("error", [FileNotFoundError, PermissionError])
def test_persistent_page_failure_writes_no_inventory(spark, tmp_path, error):
    def fail_page(keys):
        if "classes/8" in keys:
            raise error("the page was refused")

    with pytest.raises(PySparkException, match="the page was refused"):
        inventory_bucket(
            spark,
            make_list_only_folder(map(str, range(10)), 3, fail_page),
            tmp_path / "table",
        )

    assert read_tree(tmp_path) == {}


def test_empty_prefix_produces_empty_inventory(spark, tmp_path):
    root = make_list_only_folder([], 3) / "nothing"

    assert root.is_empty() and not make_list_only_folder(["a"], 3).is_empty()
    assert inventory_bucket(spark, root, tmp_path / "table").written.collect() == []
    with pytest.raises(ValueError, match="pager"):
        inventory_bucket(spark, in_bucket("gs://bucket", tmp_path), tmp_path / "other")


def test_downstream_jobs_read_bucket_via_inventory(spark, tmp_path):
    files = {
        f"{n % 2}/{n}": samples.shard(samples.record(n % 2, str(n))) for n in range(6)
    }
    folder = write_tree(tmp_path / "bucket/classes", files)
    pager = make_pager(
        {f"classes/{path}": len(data) for path, data in files.items()}, 2
    )
    bucket = Folder(in_bucket("gs://bucket/classes", tmp_path), pager=pager)

    paged_df = inventory_bucket(spark, bucket, tmp_path / "paged").written
    main(["inventory", "--input", str(folder), "--output", str(tmp_path / "mounted")])
    tree = scan_inventory(spark, bucket, tmp_path / "paged")
    merge.balanced_merge(spark, tree, tmp_path / "mix", merge.MergeOptions(max_count=3))

    mounted_df = spark.read.parquet(str(tmp_path / "mounted"))
    assert_rows(paged_df.drop("modified_at"), mounted_df.drop("modified_at").collect())
    merged = [
        data
        for path, data in read_tree(tmp_path / "mix").items()
        if plain.is_shard(path)
    ]
    assert sorted(merged) == sorted(files.values())


@pytest.mark.parametrize("scheme", ["gs", "s3a"])
def test_paginates_with_gcs_and_s3_clients(monkeypatch, scheme):
    keys = ["a/1", "a/2", "a/3"]
    modified_at = datetime(1970, 1, 1, 0, 0, 2, 5, UTC)

    def list_blobs(bucket, prefix, start_offset, page_size, fields):
        blobs = [
            SimpleNamespace(name=key, size=1, updated=modified_at)
            for key in keys
            if key >= start_offset
        ]
        return SimpleNamespace(pages=[[blob] for blob in blobs])

    def paginate(**request):
        remaining = [key for key in keys if key > request["StartAfter"]]
        return [
            {},
            *(
                {"Contents": [{"Key": key, "Size": 1, "LastModified": modified_at}]}
                for key in remaining
            ),
        ]

    s3_client = SimpleNamespace(
        get_paginator=lambda _: SimpleNamespace(paginate=paginate)
    )
    gcs_client = SimpleNamespace(list_blobs=list_blobs)
    monkeypatch.setattr(buckets, "_s3_client", lambda: s3_client)
    monkeypatch.setattr(buckets, "_cloud_storage_client", lambda: gcs_client)
    module_name = {"gs": "google.cloud.storage", "s3a": "boto3"}[scheme]

    monkeypatch.setitem(sys.modules, module_name, None)
    assert Folder(f"{scheme}://bucket/a").pager is None
    monkeypatch.setitem(sys.modules, module_name, SimpleNamespace())
    pages = Folder(f"{scheme}://bucket/a").pages("1")
    assert list(pages) == [[("2", False, 1, 2_000_005)], [("3", False, 1, 2_000_005)]]
