"""In-memory reference model of a directory of Parquet tables, and shared test assertions."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row

from tests import plain
from tests.samples import read_tree


class Record(NamedTuple):
    path: str
    index: int
    data: bytes
    features: dict | None

    @property
    def label(self) -> int | None:
        return plain.value(self.features, plain.LABEL, "int64")

    @property
    def image(self) -> bytes | None:
        return plain.value(self.features, "image/encoded", "bytes")

    @property
    def filename(self) -> str | None:
        return plain.text(self.features, "image/filename")


class Tables:
    def __init__(self, folder: Path):
        self.path = str(folder)

    def rows(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.path}/{name}.parquet").to_pylist()

    def listing(self, name: str) -> dict[str, dict]:
        return dict(sorted({row["rel_path"]: row for row in self.rows(name)}.items()))

    def files(self, name: str) -> dict[str, bytes | None]:
        return {path: row["content"] for path, row in self.listing(name).items()}

    @cached_property
    def pictures(self) -> dict[str, np.ndarray]:
        """Decoded pixels of each readable HDR file, keyed by path."""
        hdr_files = {
            p: c
            for p, c in self.files("hdr_files").items()
            if plain.extension(p) == ".hdr"
        }
        return {
            p: plain.decode_hdr_pixels(c)
            for p, c in hdr_files.items()
            if plain.decode_hdr_pixels(c) is not None
        }

    @cached_property
    def conversions(self) -> dict[str, str]:
        """Mapping from each output JPEG path to its source HDR path."""
        return {plain.stem(path) + ".jpeg": path for path in self.pictures}

    @cached_property
    def newest_uploads(self) -> dict[str, dict]:
        sorted_uploads = sorted(
            self.rows("hdr_uploads"), key=lambda r: (r["uploaded_at"], r["upload_id"])
        )
        return {
            plain.stem(row["rel_path"]) + ".jpeg": row
            for row in sorted_uploads
            if plain.extension(row["rel_path"]) == ".hdr"
            and plain.decode_hdr_pixels(row["content"]) is not None
        }

    @cached_property
    def images(self) -> dict[str, bytes | None]:
        return self.files("image_files")

    @cached_property
    def chosen_images(self) -> dict[str, bytes | None]:
        return {
            p: c
            for p, c in self.images.items()
            if plain.is_jpeg_name(p) and "_empty_" not in p
        }

    @cached_property
    def packable(self) -> dict[str, bytes]:
        return {
            path: data
            for path, data in self.chosen_images.items()
            if plain.parse_jpeg_header(data)
        }

    @cached_property
    def folder_labels(self) -> dict[str, int]:
        runs = sorted(self.rows("pack_runs"), key=lambda run: -run["run_id"])
        labels = {
            run["input_dir"]: value_or_default(run["image_class"], 1002) for run in runs
        }
        return {folder: label for folder, label in labels.items() if folder is not None}

    @cached_property
    def shards(self) -> dict[str, bytes | None]:
        return {
            path: data
            for path, data in self.files("shard_files").items()
            if plain.is_shard(path)
        }

    @cached_property
    def manifests(self) -> dict[str, tuple | None]:
        files = self.files("shard_files")
        return {
            path: plain.manifest(files[path])
            for path in files
            if path.endswith(".metadata")
        }

    @cached_property
    def records(self) -> list[Record]:
        return [
            Record(path, index, data, plain.parse_features(data))
            for path, content in self.shards.items()
            for index, (_, _, data) in enumerate(plain.frames(content))
            if data is not None
        ]

    @cached_property
    def examples(self) -> list[Record]:
        return [record for record in self.records if record.features is not None]

    @cached_property
    def labelled(self) -> list[Record]:
        return [record for record in self.examples if record.label is not None]

    @cached_property
    def classes(self) -> dict[int, dict[str, bytes | None]]:
        by_class = group(
            self.files("class_files").items(), lambda f: plain.parse_folder_class(f[0])
        )
        return {
            class_id: dict(files)
            for class_id, files in by_class.items()
            if class_id is not None
        }

    @cached_property
    def first_records(self) -> dict[str, bytes | None]:
        return {
            path: plain.first_record(data)
            for path, data in self.files("class_files").items()
        }

    @cached_property
    def example_rows(self) -> dict[int, dict]:
        def parse_entry(entry: dict) -> tuple:
            value_lists = [
                (kind, entry[f"{kind}_list"]) for kind in plain.KINDS.values()
            ]
            return next(
                (pair for pair in value_lists if pair[1] is not None), ("none", [])
            )

        return {
            row["example_id"]: {
                entry["name"]: parse_entry(entry) for entry in row["features"] or []
            }
            for row in sorted(
                self.rows("example_rows"), key=lambda row: row["example_id"]
            )
        }


def value_or_default(value, default):
    return default if value is None else value


def group(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def assert_rows(actual: DataFrame | list, expected) -> None:
    """Compare rows as multisets of tuple reprs, so NaN equals NaN and 0.0 differs from -0.0."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_counts, expected_counts = (
        Counter(repr(tuple(row)) for row in rows) for rows in (actual, expected)
    )
    assert (
        list(actual_counts - expected_counts)[:3],
        list(expected_counts - actual_counts)[:3],
    ) == ([], [])


def assert_full_shards(rows: list[Row], name_template: str, shard_size: int) -> None:
    """Assert that rows fill consecutive shards from index 0, with no gaps or duplicate positions."""
    expected_positions = [
        (name_template % (n // shard_size), n % shard_size) for n in range(len(rows))
    ]
    assert_rows([(row.shard, row.pos) for row in rows], expected_positions)


def read_written_records(output: Path, rows: list[Row], get_source=None) -> list[bytes]:
    """Return the record at each row's shard position, asserting there are no extra output files.

    If ``get_source`` is given, each shard must have a manifest listing ``get_source(row)`` for
    each of its rows.
    """
    files, records = read_tree(output), {}
    for shard, shard_rows in group(
        sorted(rows, key=lambda r: r.pos), lambda r: r.shard
    ).items():
        records[shard] = [record for _, _, record in plain.frames(files.pop(shard))]
        assert None not in records[shard]
        assert [row.pos for row in shard_rows] == list(range(len(records[shard])))
        if get_source:
            _, record_file, count, sources = plain.manifest(
                files.pop(plain.stem(shard) + ".metadata")
            )
            assert f"/{record_file}".endswith(f"/{shard}")
            assert (count, sources) == (
                len(shard_rows),
                [get_source(row) for row in shard_rows],
            )
    assert list(files) == []
    return [records[row.shard][row.pos] for row in rows]


def assert_balanced(
    draws: list[Row], members: dict[int, list], quota: int, get_key
) -> None:
    """Assert that each class has ``quota`` draws, sampled without replacement within each epoch."""
    by_class = group(
        sorted(draws, key=lambda row: row.draw_idx), lambda row: row.class_id
    )
    assert set(by_class) == set(members)
    for class_id, rows in by_class.items():
        size, member_keys = len(members[class_id]), set(members[class_id])
        assert [(row.draw_idx, row.class_size) for row in rows] == [
            (n, size) for n in range(quota)
        ]
        assert all(row.epoch == row.draw_idx // size for row in rows if "epoch" in row)
        for start in range(0, quota, size):
            epoch_keys = [get_key(row) for row in rows[start : start + size]]
            assert len(set(epoch_keys)) == len(epoch_keys) and member_keys.issuperset(
                epoch_keys
            )


def assert_interleaved(draws: list[Row]) -> None:
    """Assert that ``seq`` is contiguous and increases with ``draw_idx`` within each class."""
    sorted_draws = sorted(draws, key=lambda row: row.seq)
    assert [row.seq for row in sorted_draws] == list(range(len(draws)))
    for rows in group(sorted_draws, lambda row: row.class_id).values():
        assert [row.draw_idx for row in rows] == list(range(len(rows)))


def assert_class_files(
    rows: list[Row], start_indices: dict[int, int] | None = None
) -> None:
    """Assert that each class's files are numbered consecutively and named by class and index."""
    for class_id, class_rows in group(rows, lambda row: row.class_id).items():
        start = (start_indices or {}).get(class_id, 0)
        indices = range(start, start + len(class_rows))
        expected = [(n, f"class_{class_id:05d}/{n:05d}.tfrecord") for n in indices]
        assert_rows([(row.class_idx, row.out_path) for row in class_rows], expected)


def decode_jpegs(spark, folder: Path, contents: list[bytes]) -> list[np.ndarray]:
    """Decode JPEGs to RGB arrays with Spark's image data source, which uses Java's decoder."""
    folder.mkdir()
    for index, content in enumerate(contents):
        (folder / f"{index:09d}.jpeg").write_bytes(content)
    images = spark.read.format("image").load(str(folder)).select("image.*").collect()
    return [
        np.frombuffer(image.data, np.uint8).reshape(image.height, image.width, 3)[
            ..., ::-1
        ]
        for image in sorted(images, key=lambda image: image.origin)
    ]


def assert_jpegs_match(
    spark, folder: Path, pairs: list[tuple[bytes, np.ndarray]]
) -> None:
    """Assert that each decoded JPEG matches the sRGB levels of its linear image within tolerance."""
    decoded = decode_jpegs(spark, folder, [content for content, _ in pairs])
    for actual, (_, linear_image) in zip(decoded, pairs, strict=True):
        assert actual.shape == linear_image.shape
        assert np.abs(actual - plain.levels(linear_image)).mean() <= (
            8 if min(actual.shape[:2]) >= 8 else 24
        )
