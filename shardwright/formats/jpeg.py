"""JPEG header parsing and a baseline encoder without chroma subsampling (ITU-T T.81)."""

from __future__ import annotations

import struct
from functools import cache
from typing import NamedTuple

import numpy as np

START_OF_IMAGE = b"\xff\xd8"
MAX_DIMENSION = 0xFFFF
SEGMENT_OVERHEAD = 4

_SOF0, _SOF1, _SOF2, _DHT = 0xC0, 0xC1, 0xC2, 0xC4
_SOS = 0xDA
_DQT = 0xDB
_DRI = 0xDD
_APP0 = 0xE0
_COM = 0xFE
_PRE_FRAME_MARKERS = frozenset([_DHT, _DQT, _DRI, _COM, *range(_APP0, _APP0 + 16)])
_END_OF_IMAGE = b"\xff\xd9"
# JFIF 1.1 with square pixels and no thumbnail.
_JFIF_HEADER = (
    START_OF_IMAGE + b"\xff\xe0\x00\x10JFIF\0" + bytes([1, 1, 0, 0, 1, 0, 1, 0, 0])
)
# Three full-resolution components in a single scan. Y uses table id 0; Cb and Cr use table id 1.
_FRAME_COMPONENTS = bytes.fromhex("03 011100 021101 031101")
_SCAN_HEADER = bytes.fromhex("03 0100 0211 0311 003f00")

# Luminance and chrominance quantization tables from Annex K of the standard, in row-major order.
_QUANTIZATION_TABLES = (
    """16 11 10 16  24  40  51  61    12 12 14 19  26  58  60  55
       14 13 16 24  40  57  69  56    14 17 22 29  51  87  80  62
       18 22 37 56  68 109 103  77    24 35 55 64  81 104 113  92
       49 64 78 87 103 121 120 101    72 92 95 98 112 100 103  99""",
    """17 18 24 47  99  99  99  99    18 21 26 66  99  99  99  99
       24 26 56 99  99  99  99  99    47 66 99 99  99  99  99  99
       99 99 99 99  99  99  99  99    99 99 99 99  99  99  99  99
       99 99 99 99  99  99  99  99    99 99 99 99  99  99  99  99""",
)
# Luminance and chrominance Huffman tables from Annex K: hex symbols grouped by code length
# (1, 2, 3... bits), with groups separated by "|". All other AC symbols have 16-bit codes.
_DC_SYMBOLS = (
    "|00|01 02 03 04 05|06|07|08|09|0a|0b",
    "|00 01 02|03|04|05|06|07|08|09|0a|0b",
)
_AC_SYMBOLS = (
    "|01 02|03|00 04 11|05 12 21|31 41|06 13 51 61|07 22 71|14 32 81 91 a1|08 23 42 b1 c1"
    "|15 52 d1 f0|24 33 62 72|||82",
    "|00 01|02|03 11|04 05 21 31|06 12 41 51|07 61 71|13 22 32 81|08 14 42 91 a1 b1 c1"
    "|09 23 33 52 f0|15 62 72 d1|0a 16 24 34||e1|25 f1",
)
_RGB_TO_YCBCR = np.float32(
    [[0.299, 0.587, 0.114], [-0.168736, -0.331264, 0.5], [0.5, -0.418688, -0.081312]]
)
_ZIGZAG_ORDER = sorted(
    range(64), key=lambda i: (sum(divmod(i, 8)), i if sum(divmod(i, 8)) % 2 else -i)
)
# Encode large images in strips so that the working arrays fit in the CPU cache.
_PIXELS_PER_STRIP = 1 << 16
# Codebook rows for DC and end-of-block codes. Rows 0 to 62 are indexed by zero run length.
_DC, _END_OF_BLOCK = 63, 64


class JpegHeader(NamedTuple):
    width: int
    height: int
    components: int
    progressive: bool


def read_header(content: bytes) -> JpegHeader | None:
    """Parse the frame header, or return None if it is missing, malformed or unsupported.

    Other segments are skipped by length, so embedded thumbnails are never parsed.
    """
    if not content.startswith(START_OF_IMAGE):
        return None
    offset = len(START_OF_IMAGE)
    while offset + 4 <= len(content) and content[offset] == 0xFF:
        marker, length = struct.unpack_from(">BH", content, offset + 1)
        if marker == 0xFF:
            offset += 1
        elif length < 2 or offset + 2 + length > len(content):
            break
        elif marker in _PRE_FRAME_MARKERS:
            offset += 2 + length
        elif marker in (_SOF0, _SOF1, _SOF2) and length >= 8:
            precision, height, width, components = struct.unpack_from(
                ">BHHB", content, offset + 4
            )
            is_supported = (
                precision == 8
                and components in (1, 3, 4)
                and length >= 8 + 3 * components
            )
            return (
                JpegHeader(width, height, components, marker == _SOF2)
                if is_supported
                else None
            )
        else:
            break
    return None


def encode(pixels: np.ndarray, quality: int) -> bytes:
    """Encode 8-bit RGB pixels of shape ``[height, width, 3]`` as a JPEG."""
    height, width, _ = pixels.shape
    strip_height = 8 * max(_PIXELS_PER_STRIP // (8 * width), 1)
    scan_chunks, prev_dc, pending_bits = [], 0, (0, 0)
    for top in range(0, height, strip_height):
        coefficients = _compute_dct_coefficients(
            pixels[top : top + strip_height], quality
        )
        complete_bytes, pending_bits = _pack_bits(
            pending_bits, *_entropy_encode(coefficients, prev_dc)
        )
        scan_chunks.append(complete_bytes)
        prev_dc = coefficients[-1, :, 0]
    last_byte, n_bits = pending_bits
    scan_chunks.append(bytes([last_byte | 0xFF >> n_bits]) if n_bits else b"")
    frame_header = struct.pack(">BHH", 8, height, width) + _FRAME_COMPONENTS
    header = (
        _build_header_segments(quality)
        + _build_segment(_SOF0, frame_header)
        + _build_segment(_SOS, _SCAN_HEADER)
    )
    return header + b"".join(scan_chunks).replace(b"\xff", b"\xff\x00") + _END_OF_IMAGE


def insert_comment(encoded: bytes, comment: bytes) -> bytes:
    """Insert a comment segment after the JFIF header of a JPEG produced by :func:`encode`."""
    return (
        _JFIF_HEADER
        + _build_segment(_COM, comment)
        + encoded.removeprefix(_JFIF_HEADER)
    )


def strip_comment(encoded: bytes) -> bytes:
    """Remove the comment segment added by :func:`insert_comment`."""
    return (
        _JFIF_HEADER
        + encoded[len(_JFIF_HEADER) + SEGMENT_OVERHEAD + len(read_comment(encoded)) :]
    )


def read_comment(header: bytes) -> bytes:
    """Read the comment added by :func:`insert_comment` from a file's header; empty if absent."""
    start = len(_JFIF_HEADER) + SEGMENT_OVERHEAD
    if not header.startswith(_JFIF_HEADER + bytes([0xFF, _COM])):
        return b""
    return header[start : start - 2 + int.from_bytes(header[start - 2 : start])]


def _compute_dct_coefficients(pixels: np.ndarray, quality: int) -> np.ndarray:
    """Return quantized DCT coefficients in zigzag order, with shape ``[block, component, 64]``."""
    for axis in (0, 1):
        if padding := -pixels.shape[axis] % 8:
            pixels = pixels.take(
                np.arange(pixels.shape[axis] + padding), axis, mode="clip"
            )
    blocks = pixels.reshape(pixels.shape[0] // 8, 8, -1, 8, 3).transpose(4, 0, 2, 1, 3)
    planes = _RGB_TO_YCBCR @ (blocks.reshape(3, -1) - np.float32(128))
    return np.rint(planes.reshape(3, -1, 64) @ _build_scaled_dct(quality)).transpose(
        1, 0, 2
    )


def _entropy_encode(coefficients: np.ndarray, prev_dc) -> tuple[np.ndarray, np.ndarray]:
    """Huffman-encode a strip, returning the codes as integers along with their bit lengths."""
    # Each block has a 65th slot for the end-of-block code, emitted if its last coefficient is zero.
    slots = np.zeros((len(coefficients), 3, 65), np.int32)
    slots[..., :64] = coefficients
    slots[1:, :, 0] -= slots[:-1, :, 0]
    slots[0, :, 0] = coefficients[0, :, 0] - prev_dc
    is_coded = slots != 0
    is_coded[..., 0], is_coded[..., 64] = True, ~is_coded[..., 63]
    coded_indices = np.flatnonzero(is_coded)
    values, (block, slot) = slots.take(coded_indices), np.divmod(coded_indices, 65)
    codebook_rows = np.full_like(slot, _DC)
    np.subtract(slot[1:], slot[:-1] + 1, out=codebook_rows[1:], where=slot[1:] > 0)
    codebook_rows[slot == 64] = _END_OF_BLOCK
    sizes = np.frexp(values)[1]
    codes, lengths = _build_codebook().take(
        (block % 3 * 65 + codebook_rows) * 12 + sizes, axis=1
    )
    amplitudes = (values - (values < 0)) & ((1 << sizes) - 1)
    return codes << sizes | amplitudes, lengths + sizes


def _pack_bits(pending_bits: tuple[int, int], codes: np.ndarray, lengths: np.ndarray):
    """Append codes to a partial ``(byte, n_bits)``; return complete bytes and the new remainder."""
    ends = lengths.cumsum() + pending_bits[1]
    total_bits, starts = int(ends[-1]), ends - lengths
    word_index = starts >> 6
    shift = (starts & 63).view(np.uint64)
    aligned = (codes << (64 - lengths)).view(np.uint64)
    words = np.zeros(total_bits // 64 + 2, np.uint64)
    words[0] = pending_bits[0] << 56
    np.add.at(words, word_index, aligned >> shift)
    np.add.at(words, word_index + 1, aligned << (64 - shift))
    packed = words.astype(">u8").tobytes()
    return packed[: total_bits // 8], (packed[total_bits // 8], total_bits % 8)


def _build_segment(marker: int, payload: bytes) -> bytes:
    return struct.pack(">BBH", 0xFF, marker, len(payload) + 2) + payload


def _scale_quantization_table(table_id: int, quality: int) -> np.ndarray:
    scale_percent = 5000 // quality if quality < 50 else 200 - 2 * quality
    base_table = np.array(_QUANTIZATION_TABLES[table_id].split(), np.int64)[
        _ZIGZAG_ORDER
    ]
    return np.clip((base_table * scale_percent + 50) // 100, 1, 255).astype(np.uint8)


@cache
def _build_scaled_dct(quality: int) -> np.ndarray:
    dct_matrix = np.cos(np.outer(np.arange(8), np.arange(8) + 0.5) * np.pi / 8) / 2
    dct_matrix[0] /= np.sqrt(2)
    basis = np.kron(dct_matrix, dct_matrix)[_ZIGZAG_ORDER].T
    return np.float32(
        [basis / _scale_quantization_table(table_id, quality) for table_id in (0, 1, 1)]
    )


def _group_symbols_by_length(table_id: int, is_ac: bool) -> list[bytes]:
    table_spec = (_AC_SYMBOLS if is_ac else _DC_SYMBOLS)[table_id]
    groups = [bytes.fromhex(group) for group in table_spec.split("|")]
    run_size_symbols = (
        {run << 4 | size for run in range(16) for size in range(1, 11)}
        if is_ac
        else set()
    )
    return (
        groups
        + [b""] * (15 - len(groups))
        + [bytes(sorted(run_size_symbols.difference(*groups)))]
    )


def _build_huffman_codes(table_id: int, is_ac: bool) -> dict[int, str]:
    bit_strings, code = {}, 0
    for length, symbols in enumerate(
        _group_symbols_by_length(table_id, is_ac), start=1
    ):
        bit_strings |= {
            symbol: f"{code + i:0{length}b}" for i, symbol in enumerate(symbols)
        }
        code = (code + len(symbols)) << 1
    return bit_strings


@cache
def _build_codebook() -> np.ndarray:
    """Build a lookup table of codes and lengths by component, zero run length and value bit size."""
    codebook = np.zeros((2, 3, 65, 12), np.int64)
    for component, table_id in enumerate((0, 1, 1)):
        dc_codes, ac_codes = _build_huffman_codes(
            table_id, False
        ), _build_huffman_codes(table_id, True)
        bit_strings = {(_END_OF_BLOCK, 0): ac_codes[0]} | {
            (_DC, size): bits for size, bits in dc_codes.items()
        }
        for run in range(63):
            for size in range(1, 11):
                bit_strings[run, size] = (
                    ac_codes[0xF0] * (run // 16) + ac_codes[run % 16 << 4 | size]
                )
        for (row, size), bits in bit_strings.items():
            codebook[:, component, row, size] = int(bits, 2), len(bits)
    return codebook.reshape(2, -1)


@cache
def _build_header_segments(quality: int) -> bytes:
    segments = [_JFIF_HEADER]
    for table_id in (0, 1):
        segments.append(
            _build_segment(
                _DQT, bytes([table_id, *_scale_quantization_table(table_id, quality)])
            )
        )
        for is_ac in (False, True):
            groups = _group_symbols_by_length(table_id, is_ac)
            table_header = bytes([is_ac << 4 | table_id, *map(len, groups)])
            segments.append(_build_segment(_DHT, table_header + b"".join(groups)))
    return b"".join(segments)
