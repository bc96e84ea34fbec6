"""Unoptimized reference readers and writers for every format, independent of the library."""

from __future__ import annotations

import functools
import hashlib
import re
import struct

import numpy as np

KINDS = {1: "bytes", 2: "float", 3: "int64"}
LABEL = "image/class/label"


def md5(data: bytes | None) -> str | None:
    return None if data is None else hashlib.md5(data).hexdigest()


def extension(path: str) -> str:
    name = path.rsplit("/", 1)[-1]
    return name[name.rfind(".") :].encode().lower().decode() if "." in name else ""


def stem(path: str) -> str:
    return path[: len(path) - len(extension(path))]


def is_shard(path: str) -> bool:
    return extension(path) in ("", ".tfrecord")


def is_jpeg_name(path: str) -> bool:
    return extension(path) in (".jpg", ".jpeg")


def parse_int32(text: str) -> int | None:
    is_int32 = re.fullmatch(r"[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
    return int(text) if is_int32 else None


def parse_folder_class(path: str) -> int | None:
    segments = path.split("/")
    return (
        parse_int32(segments[0].removeprefix("class_")) if len(segments) == 2 else None
    )


def class_filter(text: str | None):
    """Parse a class filter into a predicate on class IDs, or return None if it is malformed."""
    ranges = []
    for token in filter(None, (text or "").split(",")):
        bounds = [token, token] if parse_int32(token) is not None else token.split("-")
        if len(bounds) != 2 or None in map(parse_int32, bounds):
            return None
        ranges.append(range(int(bounds[0]), int(bounds[1]) + 1))
    return lambda number: not any(ranges) or any(
        number in id_range for id_range in ranges
    )


@functools.cache
def _crc_step(state: int) -> int:
    for _ in range(8):
        state = (state >> 1) ^ (0x82F63B78 if state & 1 else 0)
    return state


def crc32c(data: bytes) -> int:
    state = 0xFFFFFFFF
    for byte in data:
        state = _crc_step((state ^ byte) & 0xFF) ^ (state >> 8)
    return state ^ 0xFFFFFFFF


@functools.cache
def checksum(data: bytes) -> bytes:
    crc = crc32c(data)
    return struct.pack("<I", ((crc >> 15) + (crc % 2**15 << 17) + 0xA282EAD8) % 2**32)


def frame(record: bytes) -> bytes:
    length = struct.pack("<Q", len(record))
    return length + checksum(length) + record + checksum(record)


def frames(content: bytes | None) -> list[tuple[int, str, bytes | None]]:
    """Return the offset, status and record of each TFRecord frame."""
    parsed, offset = [], 0
    while content and offset < len(content):
        if len(content) - offset < 12:
            return [*parsed, (offset, "truncated", None)]
        if checksum(content[offset : offset + 8]) != content[offset + 8 : offset + 12]:
            return [*parsed, (offset, "bad_length", None)]
        end = offset + 12 + struct.unpack_from("<Q", content, offset)[0]
        if end + 4 > len(content):
            return [*parsed, (offset, "truncated", None)]
        record = content[offset + 12 : end]
        is_intact = checksum(record) == content[end : end + 4]
        parsed.append(
            (offset, "intact", record) if is_intact else (offset, "bad_data", None)
        )
        offset = end + 4
    return parsed


def first_record(content: bytes | None) -> bytes | None:
    return frames(content)[0][2] if content else None


def encode_varint(number: int) -> bytes:
    number %= 2**64
    return (
        bytes([number])
        if number < 128
        else bytes([number % 128 + 128]) + encode_varint(number >> 7)
    )


def field(number: int, payload: bytes) -> bytes:
    return encode_varint(number << 3 | 2) + encode_varint(len(payload)) + payload


def encode_feature(kind: str, values: list) -> bytes:
    if kind == "none":
        return b""
    if kind == "bytes":
        return field(1, b"".join(field(1, value) for value in values))
    pack = encode_varint if kind == "int64" else struct.Struct("<f").pack
    packed = b"".join(map(pack, values))
    return field(3 if kind == "int64" else 2, field(1, packed) if values else b"")


def example(features: dict[str, tuple[str, list]]) -> bytes:
    """Serialize ``{name: (kind, values)}`` as a ``tf.train.Example``."""
    entries = b"".join(
        field(1, field(1, name.encode()) + field(2, encode_feature(*feature)))
        for name, feature in features.items()
    )
    return field(1, entries) if features else b""


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    number = 0
    for i in range(10):
        number |= (data[offset + i] & 127) << 7 * i
        if data[offset + i] < 128:
            return number % 2**64, offset + i + 1
    raise ValueError("overlong varint")


def _parse_fields(data: bytes) -> list[tuple[int, int, bytes]]:
    fields, offset = [], 0
    while offset < len(data):
        tag, offset = _read_varint(data, offset)
        if tag & 7 == 2:
            size, offset = _read_varint(data, offset)
        else:
            size = (
                _read_varint(data, offset)[1] - offset
                if tag & 7 == 0
                else {1: 8, 5: 4}[tag & 7]
            )
        if tag < 8 or offset + size > len(data):
            raise ValueError("broken field")
        fields.append((tag >> 3, tag & 7, data[offset : offset + size]))
        offset += size
    return fields


def _nested_payloads(data: bytes, field_number: int) -> list[bytes]:
    return [
        payload
        for number, wire_type, payload in _parse_fields(data)
        if (number, wire_type) == (field_number, 2)
    ]


def _parse_list_values(kind: str, data: bytes) -> list:
    if kind == "bytes":
        return _nested_payloads(data, 1)
    wire_types = (2, 5) if kind == "float" else (2, 0)
    packed = b"".join(
        payload
        for number, wire_type, payload in _parse_fields(data)
        if number == 1 and wire_type in wire_types
    )
    if kind == "float":
        return [value for (value,) in struct.iter_unpack("<f", packed)]
    values, offset = [], 0
    while offset < len(packed):
        value, offset = _read_varint(packed, offset)
        values.append((value + 2**63) % 2**64 - 2**63)
    return values


@functools.cache
def parse_features(record: bytes | None) -> dict[str, tuple[str, list]] | None:
    """Parse a record into ``{name: (kind, values)}``, or return None if not a valid Example."""
    if record is None:
        return None
    features = {}
    try:
        for entry in (
            item
            for message in _nested_payloads(record, 1)
            for item in _nested_payloads(message, 1)
        ):
            kind, values = "none", []
            for number, wire_type, payload in _parse_fields(
                b"".join(_nested_payloads(entry, 2))
            ):
                if wire_type == 2 and number in KINDS:
                    previous_values = values if KINDS[number] == kind else []
                    kind, values = KINDS[number], previous_values + _parse_list_values(
                        KINDS[number], payload
                    )
            features[[b"", *_nested_payloads(entry, 1)][-1].decode()] = kind, values
    except (IndexError, KeyError, ValueError, struct.error):
        return None
    return features


def value(features: dict | None, name: str, kind: str):
    actual_kind, values = (features or {}).get(name, (None, []))
    return values[0] if actual_kind == kind and values else None


def text(features: dict | None, name: str) -> str | None:
    try:
        return value(features, name, "bytes").decode()
    except (AttributeError, UnicodeDecodeError):
        return None


def parse_jpeg_header(content: bytes | None) -> tuple[int, int, int, bool] | None:
    """Return ``(width, height, components, is_progressive)``, or None if invalid or unsupported."""
    remaining = content[2:] if content and content[:2] == b"\xff\xd8" else b""
    while match := re.match(rb"\xff+([^\xff])(..)", remaining, re.DOTALL):
        marker = match[1][0]
        size = int.from_bytes(match[2]) - 2
        body = remaining[match.end() : match.end() + size]
        remaining = remaining[match.end() + size :]
        if len(body) != size:
            return None
        if marker in (0xC0, 0xC1, 0xC2):
            if size < 6 or body[0] != 8 or body[5] not in (1, 3, 4):
                return None
            return (
                int.from_bytes(body[3:5]),
                int.from_bytes(body[1:3]),
                body[5],
                marker == 0xC2,
            )
        if marker >> 4 != 0xE and marker not in (0xFE, 0xDB, 0xC4, 0xDD):
            return None
    return None


def base_features(path: str, content: bytes, label: int = 1002) -> dict:
    width, height, *_ = parse_jpeg_header(content)
    return {
        "image/colorspace": ("bytes", [b"RGB"]),
        "image/format": ("bytes", [b"JPEG"]),
        "image/filename": ("bytes", [path.encode()]),
        "image/encoded": ("bytes", [content]),
        "image/width": ("int64", [width]),
        "image/height": ("int64", [height]),
        "image/channels": ("int64", [3]),
        LABEL: ("int64", [label]),
    }


def background_features(
    path: str | None, content: bytes | None, label: int = 1003
) -> dict:
    if content is None:
        return {}
    return {
        "image/bg_filename": ("bytes", [path.encode()]),
        "image/bg_encoded": ("bytes", [content]),
        "image/class/bg_label": ("int64", [label]),
    }


def constant_features(arguments) -> dict:
    pairs = (item.split("=", 1) for item in arguments or [] if item and "=" in item)
    return {name: ("bytes", [raw_value.encode()]) for name, raw_value in pairs}


@functools.cache
def decode_hdr_pixels(content: bytes | None) -> np.ndarray | None:
    """Decode a Radiance HDR file to a linear ``[height, width, 3]`` array, or None if unreadable."""
    header, _, body = (content or b"").partition(b"\n\n")
    lines = header.split(b"\n")
    resolution = re.match(rb"-Y (\d+) \+X (\d+)\n", body)
    if (
        lines[0] not in (b"#?RADIANCE", b"#?RGBE")
        or b"FORMAT=32-bit_rle_rgbe" not in lines
    ):
        return None
    if not resolution or 0 in (int(resolution[1]), int(resolution[2])):
        return None
    data = bytearray(body[resolution.end() :])
    rows = []
    try:
        for _ in range(int(resolution[1])):
            rows.append(_decode_scanline(data, int(resolution[2])))
    except (IndexError, ValueError):
        return None
    return np.array(
        [
            [[c * 2.0 ** (e - 136) if e else 0.0 for c in rgb] for *rgb, e in row]
            for row in rows
        ]
    )


def _decode_scanline(data: bytearray, width: int) -> list:
    if not (8 <= width <= 32767 and list(data[:4]) == [2, 2, *divmod(width, 256)]):
        return [[data.pop(0) for _ in range(4)] for _ in range(width)]
    del data[:4]
    channels = [[], [], [], []]
    for channel in channels:
        while len(channel) < width:
            count = data.pop(0)
            if count > 128:
                channel += [data.pop(0)] * (count - 128)
            else:
                channel += [data.pop(0) for _ in range(count)]
            if count == 0 or len(channel) > width:
                raise ValueError("damaged run")
    return list(zip(*channels))


def luminance(image: np.ndarray) -> np.ndarray:
    return 0.2126 * image[..., 0] + 0.7152 * image[..., 1] + 0.0722 * image[..., 2]


def levels(image: np.ndarray) -> np.ndarray:
    linear = image.clip(0, 1)
    return np.rint(
        255
        * np.where(
            linear > 0.0031308, 1.055 * linear ** (5 / 12) - 0.055, linear * 12.92
        )
    )


def resize_nearest(image: np.ndarray, width: int, height: int) -> np.ndarray:
    old_height, old_width, _ = image.shape
    rows = [(2 * y + 1) * old_height // (2 * height) for y in range(height)]
    columns = [(2 * x + 1) * old_width // (2 * width) for x in range(width)]
    return image[np.ix_(rows, columns)]


def manifest_text(
    shard: str, sources, count: int | None = None, worker: int = 0
) -> str:
    lines = [
        "# Generated meta-data file",
        f"Worker ID:     {worker}",
        f"Record File:   {shard}",
        f"Num Files:     {len(sources) if count is None else count}",
        "File List:",
    ]
    return "".join(f"{line}\n" for line in [*lines, *sources])


def manifest(content: bytes | None) -> tuple[int, str, int, list[str]] | None:
    """Return a manifest's worker ID, record file, declared count and sources; None if malformed."""
    try:
        _, worker, shard, count, _, *sources, _ = content.decode().split("\n")
    except (AttributeError, ValueError):
        return None
    worker, shard, count = worker[15:], shard[15:], count[15:]
    if not all(re.fullmatch("[0-9]{1,18}", number) for number in (worker, count)):
        return None
    if not content.decode().startswith(manifest_text(shard, [], count, worker)):
        return None
    return int(worker), shard, int(count), sources
