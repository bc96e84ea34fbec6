"""Helpers for parsing file paths and building output file names."""

from __future__ import annotations

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    contains,
    endswith,
    equal_null,
    format_string,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    regexp_like,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    transform,
    translate,
    when,
)

from shardwright.formats import manifest

HDR_EXTENSIONS = (".hdr",)
JPEG_EXTENSIONS = (".jpg", ".jpeg")
SHARD_EXTENSIONS = (".tfrecord", "")

_EXTENSION_PATTERN = r"\.[^./]*\z"
_REMAP_PATTERN = "[^:]+:[^:]*"
_CLASS_FOLDER_PATTERN = "(?:class_)?([+-]?[0-9]+)"


def extension(path: Column | str = "rel_path") -> Column:
    """Return the ASCII-lowercased file extension with its dot, or an empty string if it has none."""
    raw_extension = regexp_extract(
        substring_index(path, "/", -1), _EXTENSION_PATTERN, 0
    )
    return translate(raw_extension, ascii_uppercase, ascii_lowercase)


def has_extension(extensions: Sequence[str], path: Column | str = "rel_path") -> Column:
    """Return whether the path has one of the given extensions, ignoring ASCII case."""
    return extension(path).isin([ext.lower() for ext in extensions])


def replace_extension(new_extension: str, path: Column | str = "rel_path") -> Column:
    return concat(regexp_replace(path, _EXTENSION_PATTERN, ""), lit(new_extension))


def is_shard(path: Column | str = "rel_path") -> Column:
    """Return whether the path is a packed shard (``.tfrecord``) or merged shard (no extension)."""
    return has_extension(SHARD_EXTENSIONS, path)


def is_manifest(path: Column | str = "rel_path") -> Column:
    return endswith(path, lit(manifest.EXTENSION))


def manifest_path(shard_path: Column | str = "rel_path") -> Column:
    """Return the path of a shard's manifest."""
    return concat(
        regexp_replace(shard_path, r"(?i)\.tfrecord\z", ""), lit(manifest.EXTENSION)
    )


def is_safe_relative_path(path: Column | str) -> Column:
    """Return whether a relative path stays under its root: no empty, ``.`` or ``..`` segments."""
    return ~regexp_like(path, lit(r"(\A|/)\.{0,2}(/|\z)"))


def get_top_level_folder(path: Column | str = "rel_path") -> Column:
    """Return the first path segment, or null for a file directly under the root."""
    return when(contains(path, lit("/")), substring_index(path, "/", 1))


def get_ancestor_folders(path: Column | str = "rel_path") -> Column:
    """Return all ancestor folders of a file, e.g. ``a`` and ``a/b`` for ``a/b/c.jpg``."""
    segments = split(path, "/")
    folders = F.slice(segments, 1, size(segments) - 1)
    return transform(
        folders, lambda _, depth: array_join(F.slice(segments, 1, depth + 1), "/")
    )


def parse_class_id(path: Column | str = "rel_path") -> Column:
    """Return the class ID of a file directly inside ``class_<number>`` or ``<number>``, else null.

    The number may be signed and zero-padded, and must fit in 32 bits.
    """
    id_string = regexp_extract(path, rf"\A{_CLASS_FOLDER_PATTERN}/[^/]+\z", 1)
    return nullif(id_string, lit("")).try_cast("int").cast("bigint")


def is_class_folder(ranges: Sequence[tuple[int, int]], folder: str) -> bool:
    """Return whether the folder name is a class ID in ``ranges`` (any ID if ``ranges`` is empty)."""
    match = re.fullmatch(_CLASS_FOLDER_PATTERN, folder)
    return bool(match) and (
        not ranges or any(low <= int(match[1]) <= high for low, high in ranges)
    )


def build_class_file_path(class_id: Column | str, file_number: Column | str) -> Column:
    """Build the path of a per-class TFRecord file, zero-padding both numbers to width five.

    A sign counts towards the width (``class_-0007``), and longer numbers are not truncated.
    """
    return format_string("class_%05d/%05d.tfrecord", class_id, file_number)


def format_shard_name(
    prefix: Column, shard_number: Column | str, suffix: str
) -> Column:
    """Return a name such as ``<prefix>00042<suffix>``, or null if ``shard_number`` is null."""
    name = concat(prefix, format_string("%05d", shard_number), lit(suffix))
    return when(isnotnull(shard_number), name)


def apply_remap(remap: Column | str, path: Column | str = "rel_path") -> Column:
    """Apply a ``from:to`` rule, given as a string or column, to every occurrence in a path.

    Returns null if the rule does not contain exactly one colon or its ``from`` is empty.
    """
    rule = lit(remap)
    replaced = replace(
        path, substring_index(rule, ":", 1), substring_index(rule, ":", -1)
    )
    return when(regexp_like(rule, lit(rf"\A{_REMAP_PATTERN}\z")), replaced)


def invert_remap(remap: str, path: Column | str = "rel_path") -> Column:
    """Reverse the rule to find a source path that :func:`apply_remap` maps to ``path``.

    Returns null if reversing the rule yields no such path. The result may not be unique: other
    source paths can also map to ``path``.
    """
    old, _, new = remap.partition(":")
    candidate = apply_remap(f"{new}:{old}", path)
    return when(equal_null(apply_remap(remap, candidate), path), candidate)


def validate_remap(remap: str) -> None:
    if not re.fullmatch(_REMAP_PATTERN, remap):
        raise ValueError(f"a remap must have the form from:to, unlike {remap!r}")


def may_be_remapped_path(remap: str, path: Column | str = "rel_path") -> Column:
    """Return whether :func:`apply_remap` could produce ``path``. False positives are possible."""
    old, _, new = remap.partition(":")
    return contains(path, lit(new)) | ~contains(path, lit(old))
