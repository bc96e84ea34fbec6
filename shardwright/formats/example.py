"""Convert ``tf.train.Example`` records to and from feature entry columns, without TensorFlow."""

from __future__ import annotations

from collections.abc import Collection
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

try:
    from google.protobuf import descriptor_pb2, message, message_factory, text_format
except ImportError:
    message_factory = None

_LIST_FIELDS = ("bytes_list", "float_list", "int64_list")
# Entries up to this size are cached: most are labels, sizes and constants repeated across records.
_SHORT_ENTRY_BYTES = 40

# The public Example schema. Its map is declared as a list of serialized entries, which has the same
# wire format and allows each entry to be parsed independently.
_PROTO_DESCRIPTOR = """
    name: "example.proto" syntax: "proto3"
    message_type { name: "BytesList"
      field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_BYTES } }
    message_type { name: "FloatList"
      field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_FLOAT } }
    message_type { name: "Int64List"
      field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_INT64 } }
    message_type { name: "Feature" oneof_decl { name: "kind" }
      field { name: "bytes_list" number: 1 type_name: ".BytesList" oneof_index: 0 }
      field { name: "float_list" number: 2 type_name: ".FloatList" oneof_index: 0 }
      field { name: "int64_list" number: 3 type_name: ".Int64List" oneof_index: 0 } }
    message_type { name: "Entry"
      field { name: "key" number: 1 type: TYPE_STRING }
      field { name: "value" number: 2 type_name: ".Feature" } }
    message_type { name: "Features"
      field { name: "feature" number: 1 label: LABEL_REPEATED type: TYPE_BYTES } }
    message_type { name: "Example"
      field { name: "features" number: 1 type_name: ".Features" } }
"""


@cache
def _get_message_classes() -> dict[str, type]:
    if message_factory is None:
        raise ImportError(
            "reading Examples needs the protobuf package on the executors"
        )
    schema = text_format.Parse(_PROTO_DESCRIPTOR, descriptor_pb2.FileDescriptorProto())
    return message_factory.GetMessages([schema])


def decode(
    record: bytes | memoryview | None, names: Collection[str] | None = None
) -> tuple[list[tuple] | None, int | None]:
    """Return a record's entries (filtered to ``names``, if given) and its total feature count.

    Duplicate names count once and keep the last entry. Both results are None if the record is not
    a valid Example.
    """
    if record is None:
        return None, None
    entries_by_name = {}
    try:
        for stored in (
            _get_message_classes()["Example"].FromString(record).features.feature[:]
        ):
            is_short = len(stored) <= _SHORT_ENTRY_BYTES
            entry = (
                _parse_entry_cached(stored) if is_short else _parse_entry(stored, names)
            )
            entries_by_name[entry[0]] = entry
    except message.DecodeError:
        return None, None
    return [
        entries_by_name[name]
        for name in entries_by_name
        if names is None or name in names
    ], len(entries_by_name)


def _parse_entry(stored: bytes, names: Collection[str] | None = None) -> tuple:
    entry = _get_message_classes()["Entry"].FromString(stored)
    name = entry.key
    value_lists = [None] * len(_LIST_FIELDS)
    if names is None or name in names:
        feature = entry.value
        if kind := feature.WhichOneof("kind"):
            value_lists[_LIST_FIELDS.index(kind)] = getattr(feature, kind).value[:]
    return name, *value_lists


_parse_entry_cached = lru_cache(maxsize=1 << 12)(_parse_entry)


def encode(features: pa.ListArray) -> pa.BinaryArray:
    """Serialize a column of feature entries, sorted by name so that the output is deterministic."""
    entries, counts = _deduplicate_features(features)
    byte_strings, floats, integers = (entries.field(name) for name in _LIST_FIELDS)
    if any(
        values.null_count
        for values in (byte_strings.flatten(), floats.flatten(), integers.flatten())
    ):
        raise ValueError("an Example cannot hold a null inside a list")
    feature = pc.coalesce(
        _encode_field(
            1,
            _concat_groups(
                _encode_field(1, byte_strings.flatten()), byte_strings.value_lengths()
            ),
        ),
        _encode_field(
            2,
            _encode_field_if_nonempty(
                _concat_groups(
                    floats.flatten().view(pa.binary(4)), floats.value_lengths()
                )
            ),
        ),
        _encode_field(
            3,
            _encode_field_if_nonempty(
                _concat_groups(
                    _encode_varints(integers.flatten()), integers.value_lengths()
                )
            ),
        ),
        b"",
    )
    map_entries = pc.binary_join_element_wise(
        _encode_field(1, entries.field("name")), _encode_field(2, feature), b""
    )
    return _encode_field_if_nonempty(
        _concat_groups(_encode_field(1, map_entries), counts)
    )


def _deduplicate_features(features: pa.ListArray) -> tuple[pa.StructArray, pa.Array]:
    """Keep the last entry per name in each row. Return the flattened entries and per-row counts."""
    entries = features.flatten()
    if entries.null_count or entries.field("name").null_count:
        raise ValueError("every feature needs a name")
    row_indices = np.repeat(
        np.arange(len(features)), features.value_lengths().fill_null(0)
    )
    name_ranks = (
        pc.rank(entries.field("name"), tiebreaker="dense").to_numpy().astype(np.int64)
    )
    dedup_keys = row_indices * (len(entries) + 1) + name_ranks
    last_indices = len(entries) - 1 - np.unique(dedup_keys[::-1], return_index=True)[1]
    counts = np.bincount(row_indices[last_indices], minlength=len(features))
    return entries.take(last_indices), pc.if_else(features.is_valid(), counts, None)


def _encode_varints(values: pa.Array) -> pa.BinaryArray:
    unsigned = values.fill_null(0).to_numpy().astype(np.uint64)
    max_bits = max(int(unsigned.max(initial=0)).bit_length(), 1)
    shifted = unsigned[:, None] >> np.arange(0, max_bits, 7, dtype=np.uint64)
    is_used = shifted > 0
    is_used[:, 0] = True
    shifted = shifted[is_used]
    varint_bytes = (shifted & 127).astype(np.uint8) | (shifted > 127).view(
        np.uint8
    ) << 7
    offsets = np.append(0, np.flatnonzero(varint_bytes < 128) + 1).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(varint_bytes)]
    return pa.Array.from_buffers(pa.binary(), len(values), buffers)


def _encode_field(field_number: int, payloads: pa.Array) -> pa.BinaryArray:
    """Encode each payload as a length-delimited field, preserving nulls."""
    tag = bytes([field_number << 3 | 2])
    lengths = _encode_varints(pc.binary_length(payloads))
    return pc.binary_join_element_wise(tag, lengths, payloads.cast(pa.binary()), b"")


def _encode_field_if_nonempty(payloads: pa.BinaryArray) -> pa.BinaryArray:
    """Encode each payload as field 1, omitting the field if the payload is empty."""
    return pc.if_else(pc.equal(payloads, b""), b"", _encode_field(1, payloads))


def _concat_groups(parts: pa.Array, counts: pa.Array) -> pa.BinaryArray:
    """Concatenate consecutive parts in groups sized by ``counts``. A null count produces null."""
    offsets = np.append(0, np.cumsum(counts.fill_null(0))).astype(np.int32)
    groups = pa.ListArray.from_arrays(
        offsets, parts.cast(pa.binary()), mask=counts.is_null()
    )
    return pc.binary_join(groups, b"")
