"""Transformations on a ``content`` column of image files.

Invalid files are flagged in ``outcome`` and never fail a task. By default, every transformation
returns exactly one output row per input row, including duplicates.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from shardwright.formats import jpeg, radiance
from shardwright.formats.conversion_note import ConversionNote
from shardwright.operators import pixels
from shardwright.operators.image_options import ImageOptions, ImageOptionsLike
from shardwright.tasks import map_steps, row_step

# Luminance ratio between consecutive histogram bins. Black has a dedicated bin.
LUMINANCE_STEP = 1.02
BLACK_BIN = -(1 << 15)

# Size of the per-task LRU cache, which avoids most repeat decoding of heavily duplicated files.
_RESULT_CACHE_SIZE = 4


def probe_jpeg(files: DataFrame, thin_by: str | None = None) -> DataFrame:
    """Replace ``content`` with its JPEG header metadata.

    ``outcome`` is ``no_content``, ``not_jpeg``, ``bad_header`` or ``ok``. Only ``ok`` rows have
    ``width``, ``height``, ``components`` and ``progressive``. ``thin_by`` applies best-effort
    deduplication first, as in :func:`map_steps`.
    """

    def probe(content: bytes | None):
        if content is None:
            yield "no_content", None, None, None, None
        elif header := jpeg.read_header(content):
            yield "ok", *header
        else:
            is_jpeg = content.startswith(jpeg.START_OF_IMAGE)
            yield "bad_header" if is_jpeg else "not_jpeg", None, None, None, None

    output_schema = (
        "outcome string, width int, height int, components int, progressive boolean"
    )
    step = row_step(probe, ["content"], output_schema, drop=["content"])
    return map_steps(files, step, thin_by=thin_by)


def _map_hdr(
    files: DataFrame, image_fn: Callable, output_fields: list[str]
) -> DataFrame:
    """Decode HDR files and add ``outcome`` and ``output_fields`` from ``image_fn(rgbe, content)``."""
    null_values = [None] * len(output_fields)
    cache = {}

    def process(content: bytes | None) -> tuple:
        if content is None:
            return "no_content", *null_values
        if (rgbe := radiance.decode(content)) is None:
            return "unreadable", *null_values
        values = image_fn(rgbe, content)
        return ("unusable_size", *null_values) if values is None else ("ok", *values)

    def process_cached(content: bytes | None):
        cache[content] = row = cache.pop(content, None) or process(content)
        if len(cache) > _RESULT_CACHE_SIZE:
            del cache[next(iter(cache))]
        yield row

    step = row_step(
        process_cached,
        ["content"],
        ", ".join(["outcome string", *output_fields]),
        drop=["content"],
    )
    return map_steps(_repartition_if_small(files), step)


def _repartition_if_small(files: DataFrame) -> DataFrame:
    """Repartition input with too few partitions to use the cores, as image processing is slow."""
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    if files.isStreaming or 2 * files.rdd.getNumPartitions() > parallelism:
        return files
    return files.repartition(parallelism)


def probe_hdr(files: DataFrame) -> DataFrame:
    """Replace ``content`` with ``outcome``, ``width`` and ``height``, validating every scanline."""
    return _map_hdr(
        files, lambda rgbe, _: rgbe.shape[1::-1], ["width int", "height int"]
    )


def convert_hdr(files: DataFrame, options: ImageOptionsLike = ()) -> DataFrame:
    """Apply the image options and replace HDR ``content`` with a ``jpeg`` column.

    Also adds ``outcome``, the source and output dimensions, and ``mean_level``, the mean 8-bit
    value. Decoded pixels never leave the task. ``unusable_size`` flags an image that ends up empty
    or exceeds the JPEG dimension limit. Each JPEG embeds a :class:`ConversionNote` recording its
    source and options.
    """
    parsed_options = ImageOptions.parse(options)
    options_digest = parsed_options.digest

    def convert(rgbe: np.ndarray, content: bytes):
        if parsed_options.steps:
            srgb = radiance.linear_to_srgb(
                parsed_options.apply(radiance.rgbe_to_linear(rgbe))
            )
        else:
            srgb = radiance.rgbe_to_srgb(rgbe)
        if not srgb.size or max(srgb.shape) > jpeg.MAX_DIMENSION:
            return None
        stats = *rgbe.shape[1::-1], *srgb.shape[1::-1], int(srgb.sum()) / srgb.size
        source_fingerprint = hashlib.md5(
            content, usedforsecurity=False
        ).hexdigest(), len(content)
        jpeg_bytes = jpeg.encode(srgb, parsed_options.quality)
        note = ConversionNote(
            options_digest,
            *source_fingerprint,
            *stats,
            len(jpeg_bytes),
            zlib.crc32(jpeg_bytes),
        )
        return *stats, note.attach(jpeg_bytes)

    size_fields = ["source_width int", "source_height int", "width int", "height int"]
    return _map_hdr(files, convert, [*size_fields, "mean_level double", "jpeg binary"])


def transform_images(
    files: DataFrame, options: ImageOptionsLike, precise: bool = False
) -> DataFrame:
    """Apply the image options and replace HDR ``content`` with ``width``, ``height`` and ``pixels``.

    ``pixels`` holds unclipped linear RGB values in row-major order, as floats, or as doubles if
    ``precise`` is set.
    """
    parsed_options = ImageOptions.parse(options)

    def transform(rgbe: np.ndarray, _):
        image = parsed_options.apply(radiance.rgbe_to_linear(rgbe))
        values = image.astype(np.float64 if precise else np.float32).ravel()
        return (*image.shape[1::-1], values) if image.size else None

    element_type = "double" if precise else "float"
    return _map_hdr(
        files, transform, ["width int", "height int", f"pixels array<{element_type}>"]
    )


def summarize_images(files: DataFrame, options: ImageOptionsLike) -> DataFrame:
    """Like :func:`transform_images`, but return luminance statistics instead of pixels.

    The statistics are ``min_grey``, ``max_grey``, ``mean_grey`` and ``weighted_sum``, which weights
    each pixel by its 1-based position so that it is sensitive to pixel order.
    """
    parsed_options = ImageOptions.parse(options)

    def summarize(rgbe: np.ndarray, _):
        image = parsed_options.apply(radiance.rgbe_to_linear(rgbe))
        if not image.size:
            return None
        grey = pixels.luminance(image).ravel()
        weighted_sum = grey @ np.arange(1.0, grey.size + 1)
        return *image.shape[1::-1], grey.min(), grey.max(), grey.mean(), weighted_sum

    stat_fields = [
        f"{name} double"
        for name in ("min_grey", "max_grey", "mean_grey", "weighted_sum")
    ]
    return _map_hdr(files, summarize, ["width int", "height int", *stat_fields])


def compute_luminance_histograms(files: DataFrame) -> DataFrame:
    """Replace HDR ``content`` with logarithmic ``bins``, their pixel ``counts`` and ``n_clipped``.

    Bin ``b`` is centred on ``LUMINANCE_STEP ** b``. Histograms can be summed across images, and
    have fewer than ten thousand bins over the format's full dynamic range.
    """

    def compute_histogram(rgbe: np.ndarray, _):
        image = radiance.rgbe_to_linear(rgbe)
        with np.errstate(divide="ignore"):
            bin_indices = np.rint(
                np.log(pixels.luminance(image)) / np.log(LUMINANCE_STEP)
            )
        bins, counts = np.unique(
            np.maximum(bin_indices, BLACK_BIN).astype(np.int32), return_counts=True
        )
        return bins, counts, np.count_nonzero((image > 1).any(axis=2))

    return _map_hdr(
        files,
        compute_histogram,
        ["bins array<int>", "counts array<bigint>", "n_clipped bigint"],
    )
