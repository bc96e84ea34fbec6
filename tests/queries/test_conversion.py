"""Test conversion queries against brute-force reference implementations."""

import math

import numpy as np
import pytest

from shardwright.queries import conversion
from tests import plain
from tests.model import assert_jpegs_match, assert_rows, group
from tests.samples import read_tree


def apply_tone_map(image):
    return image / (1 + plain.luminance(image)[..., None])


def test_hdr_to_jpeg(spark, data, output, tmp_path):
    rows = conversion.hdr_to_jpeg(spark, data.path, output).collect()

    expected = []
    for path in (p for p in data.files("hdr_files") if plain.extension(p) == ".hdr"):
        out_path = plain.stem(path) + ".jpeg"
        if data.conversions.get(out_path) == path:
            levels = plain.levels(data.pictures[path])
            expected.append(
                (
                    path,
                    out_path,
                    "converted",
                    *levels.shape[1::-1],
                    float(levels.mean()),
                )
            )
        else:
            outcome = "superseded" if path in data.pictures else "unreadable"
            expected.append((path, out_path, outcome, None, None, None))
    assert_rows([row[:-1] for row in rows], expected)
    converted = [row for row in rows if row.jpeg is not None]
    assert read_tree(output) == {row.out_path: row.jpeg for row in converted}
    assert len(converted) == len(data.conversions)
    assert_jpegs_match(
        spark,
        tmp_path / "seen",
        [(r.jpeg, data.pictures[r.rel_path]) for r in converted],
    )


def test_hdr_to_jpeg_with_options(spark, data, output, tmp_path):
    rows = conversion.hdr_to_jpeg_with_options(spark, data.path, output).collect()

    expected_images = {
        path: plain.resize_nearest(apply_tone_map(image), 32, 24)
        for path, image in data.pictures.items()
    }
    expected = [
        (
            out_path,
            path,
            *data.pictures[path].shape[1::-1],
            float(plain.levels(expected_images[path]).mean()),
        )
        for out_path, path in data.conversions.items()
    ]
    assert_rows([row[:-1] for row in rows], expected)
    assert read_tree(output) == {row.out_path: row.jpeg for row in rows}
    assert_jpegs_match(
        spark,
        tmp_path / "seen",
        [(row.jpeg, expected_images[row.rel_path]) for row in rows],
    )


def apply_separable_filter(image, kernel, radius, sizes=None):
    """Apply a separable filter by direct convolution, replicating edge pixels as padding."""
    for size in sizes or image.shape[:2]:
        scale, lines = len(image) / size, []
        for centre in (np.arange(size) + 0.5) * scale - 0.5:
            taps = range(
                math.ceil(centre - radius * scale),
                math.floor(centre + radius * scale) + 1,
            )
            weights = [kernel((tap - centre) / scale) for tap in taps]
            lines.append(np.average(image.take(taps, 0, mode="clip"), 0, weights))
        image = np.swapaxes(lines, 0, 1)
    return image.clip(0)


def apply_gaussian_blur(image, sigma):
    return apply_separable_filter(
        image, lambda x: math.exp(-x * x / (2 * sigma**2)), math.ceil(3 * sigma)
    )


def apply_color_adjustments(image):
    image = apply_gaussian_blur(
        image / (1 + apply_gaussian_blur(plain.luminance(image), 2)[..., None]), 0.5
    )
    sizes = [max(1, int(0.75 * side + 0.5)) for side in image.shape[:2]]
    image = apply_separable_filter(
        image, lambda x: np.sinc(x) * np.sinc(x / 3), 3, sizes
    )
    image = (image + 0.6 * (image - apply_gaussian_blur(image, 1))).clip(0)
    image = ((image - 0.01) / 0.94).clip(0) ** (1 / 1.1)
    luminance = plain.luminance(image)[..., None]
    return (luminance + 1.15 * (image - luminance)).clip(0)


def test_hdr_to_jpeg_free_options(spark, data, output, tmp_path):
    rows = conversion.hdr_to_jpeg_free_options(spark, data.path, output).collect()

    assert {row.out_path: row.rel_path for row in rows} == data.conversions
    assert read_tree(output) == {row.out_path: row.jpeg for row in rows}
    expected_images = [
        apply_color_adjustments(data.pictures[row.rel_path]) for row in rows
    ]
    for row, image in zip(rows, expected_images):
        assert (row.height, row.width) == image.shape[:2]
        assert row.mean_level == pytest.approx(plain.levels(image).mean(), abs=0.002)
    assert_jpegs_match(
        spark,
        tmp_path / "seen",
        [(r.jpeg, image) for r, image in zip(rows, expected_images)],
    )


def test_refresh_jpeg_tree(spark, data, output, tmp_path):
    rows = conversion.refresh_jpeg_tree(spark, data.path, output).collect()

    sources = {
        out_path: ("kept", path, None, data.pictures[path])
        for out_path, path in data.conversions.items()
    }
    for out_path, upload in data.newest_uploads.items():
        action = "updated" if out_path in sources else "inserted"
        image = plain.decode_hdr_pixels(upload["content"])
        sources[out_path] = action, upload["rel_path"], upload["upload_id"], image
    expected = [
        (out_path, *source, *image.shape[1::-1], float(plain.levels(image).mean()))
        for out_path, (*source, image) in sources.items()
    ]
    assert_rows([row[:-1] for row in rows], expected)
    assert read_tree(output / "jpeg") == {row.out_path: row.jpeg for row in rows}
    assert_jpegs_match(
        spark, tmp_path / "seen", [(r.jpeg, sources[r.out_path][-1]) for r in rows]
    )


def test_transform_geometry(spark, data):
    expected = []
    for path, image in data.pictures.items():
        # A flip followed by a clockwise rotation is equivalent to a transpose.
        transposed = image[1:193, 2:258].swapaxes(0, 1)
        if transposed.size:
            width, height = (
                math.ceil(2 * side / 3) for side in transposed.shape[1::-1]
            )
            pixels = plain.resize_nearest(transposed, width, height)[:, ::-1]
            expected.append((path, width, height, pixels.ravel().tolist()))
    assert_rows(conversion.transform_geometry(spark, data.path), expected)


def test_transform_tones(spark, data):
    rows = conversion.transform_tones(spark, data.path).collect()

    assert sorted(row.rel_path for row in rows) == list(data.pictures)
    for row in rows:
        luminance = plain.luminance(
            apply_tone_map(data.pictures[row.rel_path]) ** (1 / 2.2)
        )
        weighted_sum = (luminance.ravel() * np.arange(1, luminance.size + 1)).sum()
        assert row[1:] == pytest.approx(
            (
                *luminance.shape[::-1],
                luminance.min(),
                luminance.max(),
                luminance.mean(),
                weighted_sum,
            ),
            1e-10,
        )


def test_approx_hdr_luminance(spark, data):
    rows = conversion.approx_hdr_luminance(spark, data.path).collect()

    listing = data.listing("hdr_files")
    paths_by_folder = group(data.pictures, lambda path: listing[path]["folder"] or "")
    assert sorted(row.folder for row in rows) == sorted(paths_by_folder)
    for row in rows:
        pixels = np.concatenate(
            [data.pictures[path].reshape(-1, 3) for path in paths_by_folder[row.folder]]
        )
        assert row[1:4] == (
            len(paths_by_folder[row.folder]),
            len(pixels),
            (pixels.max(axis=1) > 1).sum(),
        )
        sorted_luminance = np.sort(plain.luminance(pixels))
        exact_percentiles = [
            sorted_luminance[-(-percent * len(pixels) // 100) - 1]
            for percent in (5, 50, 99)
        ]
        assert row[4:] == pytest.approx(exact_percentiles, rel=0.0101, abs=0)
