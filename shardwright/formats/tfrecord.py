"""TFRecord frames: an 8-byte length, its checksum, the record, and the record's checksum."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import BinaryIO

from shardwright.formats.crc32c import POLYNOMIAL, crc32c

HEADER_BYTES = 12
FRAMING_BYTES = 16

INTACT = "intact"
BAD_DATA = "bad_data"
BAD_LENGTH = "bad_length"
TRUNCATED = "truncated"

_FOOTER_BYTES = FRAMING_BYTES - HEADER_BYTES
_MASK_DELTA = 0xA282EAD8
_READ_AHEAD_BYTES = 1 << 20

FrameSpans = Iterator[tuple[int, int, str | None]]

_CRC_TABLE = list(range(256))
for _ in range(8):
    _CRC_TABLE = [(crc >> 1) ^ (POLYNOMIAL * (crc & 1)) for crc in _CRC_TABLE]


def _mask_crc(crc: int) -> bytes:
    return (((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF).to_bytes(4, "little")


@lru_cache(maxsize=1 << 16)
def encode_header(length: int) -> bytes:
    """Return the 12-byte frame header for a record of the given length."""
    length_bytes = length.to_bytes(8, "little")
    crc = 0xFFFFFFFF
    for byte in length_bytes:
        crc = _CRC_TABLE[(crc ^ byte) & 0xFF] ^ (crc >> 8)
    return length_bytes + _mask_crc(crc ^ 0xFFFFFFFF)


def _encode_footers(records: Sequence[bytes | memoryview]) -> list[bytes]:
    """Return the 4-byte frame footer (masked CRC32C) for each record."""
    return [_mask_crc(crc) for crc in crc32c(records).tolist()]


def frame_records(records: Sequence[bytes | None]) -> list[bytes | None]:
    """Wrap each record in a TFRecord frame, passing None values through."""
    footers = iter(
        _encode_footers([record for record in records if record is not None])
    )
    return [
        (
            None
            if record is None
            else b"".join((encode_header(len(record)), record, next(footers)))
        )
        for record in records
    ]


def extract_record(frame: bytes | memoryview | None) -> bytes | memoryview | None:
    return None if frame is None else frame[HEADER_BYTES:-_FOOTER_BYTES]


def read_checksum(frame: bytes | memoryview) -> int:
    """Return the record checksum stored in the footer of a complete frame."""
    return int.from_bytes(frame[-_FOOTER_BYTES:], "little")


def verify_checksums(frames: Sequence[memoryview]) -> list[bool]:
    """Return whether the record in each complete frame matches its stored checksum."""
    footers = _encode_footers([extract_record(frame) for frame in frames])
    return [frame[-_FOOTER_BYTES:] == footer for frame, footer in zip(frames, footers)]


def scan_frames_in_bytes(content: bytes, file_size: int | None = None) -> FrameSpans:
    """Locate the frames in an in-memory file, or in a prefix of a file of ``file_size`` bytes."""
    return _scan_frames(
        lambda start: content[start : start + HEADER_BYTES], file_size or len(content)
    )


def scan_frames_in_file(file: BinaryIO, file_size: int) -> FrameSpans:
    """Locate the frames in an open file, seeking past records larger than the read buffer."""
    buffer_start, buffer = 0, b""

    def read_header(start: int) -> bytes:
        nonlocal buffer_start, buffer
        if start + HEADER_BYTES > buffer_start + len(buffer):
            file.seek(start)
            buffer_start, buffer = start, file.read(_READ_AHEAD_BYTES)
        return buffer[start - buffer_start : start - buffer_start + HEADER_BYTES]

    return _scan_frames(read_header, file_size)


def _scan_frames(read_header: Callable[[int], bytes], file_size: int) -> FrameSpans:
    """Scan a file's frame headers, yielding ``(start, end, error)`` for each frame.

    Record payloads are not inspected. Scanning stops at a corrupt header or truncated frame, since
    later frames cannot be located. For that final frame, ``end`` covers only the header.
    """
    start = 0
    while start < file_size:
        header = read_header(start)
        length = int.from_bytes(header[:8], "little")
        end = start + length + FRAMING_BYTES
        if len(header) == HEADER_BYTES and header != encode_header(length):
            yield start, start + len(header), BAD_LENGTH
            return
        if end > file_size:
            yield start, start + len(header), TRUNCATED
            return
        yield start, end, None
        start = end
