"""NumPy operations on a single linear RGB image of shape ``[height, width, 3]``."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import cache, lru_cache

import numpy as np

# Luminance weights of red, green and blue (ITU-R BT.709).
_LUMINANCE_WEIGHTS = np.array([0.2126, 0.7152, 0.0722])
_LINES_PER_BAND = 64

# Resampling filters as (support radius in pixels, weight as a function of distance).
FILTERS: dict[str, tuple[float, Callable[[np.ndarray], np.ndarray]]] = {
    "box": (0.5, np.ones_like),
    "triangle": (1.0, lambda d: 1 - d),
    "catrom": (
        2.0,
        lambda d: np.where(
            d < 1, (1.5 * d - 2.5) * d * d + 1, (1 - d) * (d - 2) ** 2 / 2
        ),
    ),
    "lanczos": (3.0, lambda d: np.sinc(d) * np.sinc(d / 3)),
}


def luminance(image: np.ndarray) -> np.ndarray:
    """Return luminance with shape ``[height, width, 1]``, so it broadcasts across channels."""
    return (image @ _LUMINANCE_WEIGHTS)[..., None]


def crop(image: np.ndarray, width: int, height: int, left: int, top: int) -> np.ndarray:
    return image[top : top + height, left : left + width]


def sample(image: np.ndarray, width: int, height: int) -> np.ndarray:
    """Resize using nearest-neighbour sampling at each output pixel's centre."""
    for axis, size in enumerate((height, width)):
        image = image.take(
            (2 * np.arange(size) + 1) * image.shape[axis] // (2 * size), axis
        )
    return image


def resample(
    image: np.ndarray, width: int, height: int, reach: float, weight
) -> np.ndarray:
    """Resize with a separable filter, widened when downscaling. Edge pixels are replicated."""
    for size in (height, width):
        lines = image.reshape(len(image), -1)
        bands = _build_weight_bands(len(image), size, reach, weight)
        resampled = np.concatenate(
            [band @ lines[offset : offset + band.shape[1]] for offset, band in bands]
        )
        image = resampled.reshape(size, *image.shape[1:]).swapaxes(0, 1)
    return np.maximum(image, 0.0)


@lru_cache(maxsize=256)
def _build_weight_bands(
    old_size: int, size: int, reach: float, weight
) -> list[tuple[int, np.ndarray]]:
    """Build the banded resampling matrix as ``(offset, dense block)`` pairs along its diagonal."""
    scale = old_size / size
    filter_scale, bands = max(scale, 1.0), []
    for start in range(0, size, _LINES_PER_BAND):
        rows = np.arange(min(_LINES_PER_BAND, size - start))
        centres = (start + rows + 0.5) * scale - 0.5
        taps = (
            np.floor(centres - reach * filter_scale)
            + np.arange(2 * reach * filter_scale + 2)[:, None]
        )
        distance = np.abs(taps - centres) / filter_scale
        taps = np.clip(taps, 0, old_size - 1).astype(np.intp)
        band = np.zeros((len(rows), np.ptp(taps) + 1))
        np.add.at(
            band,
            (rows, taps - taps.min()),
            np.where(distance <= reach, weight(distance), 0),
        )
        bands.append((taps.min(), band / band.sum(axis=1, keepdims=True)))
    return bands


@cache
def _gaussian_kernel(sigma: float) -> Callable[[np.ndarray], np.ndarray]:
    return lambda distance: np.exp(-0.5 * (distance / sigma) ** 2)


def blur(image: np.ndarray, radius: float, sigma: float) -> np.ndarray:
    """Apply a Gaussian blur. A radius of 0 defaults to ``3 * sigma``, rounded up."""
    height, width, _ = image.shape
    return resample(
        image, width, height, radius or math.ceil(3 * sigma), _gaussian_kernel(sigma)
    )


def unsharp(
    image: np.ndarray,
    radius: float,
    sigma: float,
    gain: float = 1.0,
    threshold: float = 0.0,
) -> np.ndarray:
    detail = image - blur(image, radius, sigma)
    return np.maximum(
        image + np.where(np.abs(detail) >= threshold, gain * detail, 0.0), 0.0
    )


def level(
    image: np.ndarray, black: float, white: float, gamma: float = 1.0
) -> np.ndarray:
    """Rescale the range ``[black, white]`` to ``[0, 1]``. No-op if the two are equal."""
    if black == white:
        return image
    return np.maximum((image - black) / (white - black), 0.0) ** (1 / gamma)


def modulate(
    image: np.ndarray, brightness: float, saturation: float = 100.0, hue: float = 100.0
) -> np.ndarray:
    """Adjust brightness, saturation and hue, given as percentages where 100 means no change.

    A hue of 0 or 200 is a 180-degree rotation.
    """
    angle = (hue / 100 - 1) * math.pi
    coefficients = [(1 + 2 * math.cos(angle - i * math.tau / 3)) / 3 for i in range(3)]
    hue_rotated = image @ np.array(
        [np.roll(coefficients, channel) for channel in range(3)]
    )
    grey = luminance(hue_rotated)
    return np.maximum(grey + (hue_rotated - grey) * (saturation / 100), 0.0) * (
        brightness / 100
    )


def greyscale(image: np.ndarray) -> np.ndarray:
    return luminance(image).repeat(3, axis=2)


def tonemap(image: np.ndarray) -> np.ndarray:
    """Apply the global operator of Reinhard et al., "Photographic Tone Reproduction", 2002."""
    return image / (1 + luminance(image))


def local_tonemap(image: np.ndarray, sigma: float) -> np.ndarray:
    """Tone map each pixel by its neighbourhood luminance (dodge and burn), keeping fine contrast."""
    return image / (1 + blur(luminance(image), 0, sigma))
