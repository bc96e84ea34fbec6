"""Tests for parsing and applying image options."""

import numpy as np
import pytest

from shardwright.operators.image_options import ImageOptions
from shardwright.operators.pixels import FILTERS
from tests import plain

SAMPLE_IMAGE = np.random.default_rng(0).uniform(0.1, 0.9, (20, 30, 3))


def apply(options, image=SAMPLE_IMAGE):
    return ImageOptions.parse(options).apply(image)


@pytest.mark.parametrize(
    ("size", "width", "height"),
    [
        ("15x15", 15, 10),
        ("15x15!", 15, 15),
        ("10x10^", 15, 10),
        ("60x60>", 30, 20),
        ("60", 60, 40),
        ("x5", 8, 5),
        ("50%", 15, 10),
        ("0.1%", 1, 1),
        ("2/3", 20, 14),
    ],
)
def test_sample_and_resize_output_dimensions(size, width, height):
    assert (
        apply(f"-sample {size}").shape
        == apply(f"-resize {size}").shape
        == (height, width, 3)
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ("", SAMPLE_IMAGE),
        ("-flip -flop", SAMPLE_IMAGE[::-1, ::-1]),
        ("-rotate -180", SAMPLE_IMAGE[::-1, ::-1]),
        ("-rotate 90", SAMPLE_IMAGE[::-1].swapaxes(0, 1)),
        (["-crop", "99x2+28+1"], SAMPLE_IMAGE[1:3, 28:]),
        ("-gamma 2", np.sqrt(SAMPLE_IMAGE)),
        ("-exposure -1", SAMPLE_IMAGE / 2),
        ("-negate", 1 - SAMPLE_IMAGE),
        ("-level 10%,60%", (SAMPLE_IMAGE - 0.1) * 2),
        ("-level 0,4,2", np.sqrt(SAMPLE_IMAGE / 4)),
        ("-auto-level", (SAMPLE_IMAGE - SAMPLE_IMAGE.min()) / np.ptp(SAMPLE_IMAGE)),
        ("-modulate 50", SAMPLE_IMAGE / 2),
        ("-modulate 100,0", np.dstack([plain.luminance(SAMPLE_IMAGE)] * 3)),
        ("-modulate 100,100,166.66666667", np.roll(SAMPLE_IMAGE, 1, axis=2)),
        ("-resize 100%", SAMPLE_IMAGE),
        (
            "-filter Box -resize 50%",
            SAMPLE_IMAGE.reshape(10, 2, 15, 2, 3).mean(axis=(1, 3)),
        ),
        ("-unsharp 0x1+2+1", SAMPLE_IMAGE),
    ],
)
def test_options_produce_expected_pixels(options, expected):
    np.testing.assert_allclose(apply(options), expected, atol=1e-8)


@pytest.mark.parametrize("name", FILTERS)
def test_resize_filters_preserve_linear_gradient(name):
    gradient = np.broadcast_to(np.arange(400.0)[:, None], (2, 400, 3))
    resized = apply(f"-filter {name} -resize 50%", gradient)
    np.testing.assert_allclose(resized[0, 3:-3, 0], np.arange(0.5, 400, 2)[3:-3])


def test_blur_impulse_response_is_gaussian():
    impulse = np.zeros((21, 21, 3))
    impulse[10, 10] = 1
    kernel = np.exp(-np.arange(-6, 7) ** 2 / 8)
    np.testing.assert_allclose(
        apply("-blur 0x2", impulse)[4:17, 4:17, 0],
        np.outer(kernel, kernel) / kernel.sum() ** 2,
    )


def test_sharpening_increases_contrast():
    assert apply("-sharpen 0x1").std() > 1.3 * SAMPLE_IMAGE.std()


def test_local_tone_mapping_preserves_highlight_detail():
    locally_mapped = apply("-local-tonemap 3 -greyscale", 100 * SAMPLE_IMAGE)
    assert (
        locally_mapped.std()
        > 10 * apply("-tonemap -greyscale", 100 * SAMPLE_IMAGE).std()
    )


def test_empty_crop_skips_remaining_steps():
    assert apply("-crop 5x5+40+0 -resize 8x8! -auto-level").size == 0


@pytest.mark.parametrize(
    "options",
    [
        "-swirl 3",
        "flip",
        "-resize",
        "-resize 0x0",
        "-sample 0%",
        "-rotate 45",
        "-blur 0x0",
        "-gamma 0",
        "-filter cubic",
        "-quality 101",
        "-crop 3x3",
    ],
)
def test_rejects_invalid_options(options):
    with pytest.raises(ValueError, match="image option"):
        ImageOptions.parse(options)
