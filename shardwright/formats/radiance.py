"""Decoder for Radiance HDR images (Ward, "Real Pixels", Graphics Gems II, 1991)."""

from __future__ import annotations

import re
from functools import cache

import numpy as np

_SIGNATURES = (b"#?RADIANCE", b"#?RGBE")
_FORMAT = b"FORMAT=32-bit_rle_rgbe"
_RESOLUTION_PATTERN = re.compile(
    rb"\n\n-Y 0*([1-9][0-9]{0,9}) \+X 0*([1-9][0-9]{0,9})\n"
)
_EXPONENT_SCALE = np.append(0.0, np.ldexp(1.0, np.arange(1, 256) - 136))


def decode(content: bytes) -> np.ndarray | None:
    """Return the R, G, B and exponent bytes as ``[height, width, 4]``, or None if unreadable."""
    header_end = max(content.find(b"\n\n"), 0)
    header_lines = content[:header_end].split(b"\n")
    resolution = _RESOLUTION_PATTERN.match(content, header_end)
    if (
        not resolution
        or header_lines[0] not in _SIGNATURES
        or _FORMAT not in header_lines
    ):
        return None
    height = int(resolution[1])
    width = int(resolution[2])
    try:
        planes = _decode_scanlines(content, resolution.end(), width, height)
    except (IndexError, ValueError):
        return None
    return np.frombuffer(planes, np.uint8).reshape(height, 4, width).transpose(0, 2, 1)


def _decode_scanlines(
    content: bytes, offset: int, width: int, height: int
) -> bytearray:
    """Decode run-length encoded or uncompressed scanlines, one channel at a time.

    Memory use scales with the actual data, not with the dimensions declared in the header.
    """
    rle_header = (
        b"\x02\x02" + width.to_bytes(2, "big") if 8 <= width <= 0x7FFF else None
    )
    planes = bytearray()
    for _ in range(height):
        if rle_header and content.startswith(rle_header, offset):
            offset += 4
            for _channel in range(4):
                remaining = width
                while remaining:
                    count = content[offset]
                    if count > 128:
                        count -= 128
                        planes += content[offset + 1 : offset + 2] * count
                        offset += 2
                    else:
                        planes += content[offset + 1 : offset + 1 + count]
                        offset += 1 + count
                    if not 0 < count <= remaining:
                        raise ValueError(
                            "a run is empty or passes the end of its scanline"
                        )
                    remaining -= count
        else:
            for channel in range(4):
                planes += content[offset + channel : offset + 4 * width : 4]
            offset += 4 * width
        if offset > len(content):
            raise ValueError("the file ends inside a scanline")
    return planes


def rgbe_to_linear(rgbe: np.ndarray) -> np.ndarray:
    """Convert RGBE pixels to linear RGB values of shape ``[height, width, 3]``."""
    return rgbe[..., :3] * _EXPONENT_SCALE[rgbe[..., 3:]]


def linear_to_srgb(linear: np.ndarray) -> np.ndarray:
    """Clip linear RGB values to [0, 1] and encode them as 8-bit sRGB."""
    clipped = np.clip(linear, 0.0, 1.0)
    srgb = np.where(
        clipped <= 0.0031308, 12.92 * clipped, 1.055 * clipped ** (1 / 2.4) - 0.055
    )
    return (srgb * 255 + 0.5).astype(np.uint8)


def rgbe_to_srgb(rgbe: np.ndarray) -> np.ndarray:
    """Compute ``linear_to_srgb(rgbe_to_linear(rgbe))`` using a lookup table."""
    planes = rgbe.swapaxes(1, 2)
    return _build_srgb_lookup_table()[
        planes[:, 3:].astype(np.uint16) << 8 | planes[:, :3]
    ].swapaxes(1, 2)


@cache
def _build_srgb_lookup_table() -> np.ndarray:
    return linear_to_srgb(np.outer(_EXPONENT_SCALE, np.arange(256))).ravel()
