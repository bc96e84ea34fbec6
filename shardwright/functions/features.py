"""Column expressions for building and reading the features of an Example.

Features are stored as an array of entries, each with a name and at most one of three value lists.
The last entry with a given name takes precedence, so appending an entry overrides that feature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    expr,
    get,
    lit,
    named_struct,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    transform,
    try_validate_utf8,
    unhex,
    when,
    xxhash64,
)

LIST_TYPES = {
    "bytes_list": "array<binary>",
    "float_list": "array<float>",
    "int64_list": "array<bigint>",
}
FEATURES_TYPE = "array<struct<name: string, {}>>".format(
    ", ".join(f"{field}: {list_type}" for field, list_type in LIST_TYPES.items())
)

# Feature names for a packed image, followed by those for its background.
COLORSPACE = "image/colorspace"
FORMAT = "image/format"
FILENAME = "image/filename"
IMAGE = "image/encoded"
WIDTH = "image/width"
HEIGHT = "image/height"
CHANNELS = "image/channels"
LABEL = "image/class/label"
BG_FILENAME = "image/bg_filename"
BG_IMAGE = "image/bg_encoded"
BG_LABEL = "image/class/bg_label"

IMAGE_DATA_FEATURES = (IMAGE, BG_IMAGE)
BASE_FEATURES = {
    **dict.fromkeys([COLORSPACE, FORMAT, FILENAME, IMAGE], "bytes_list"),
    **dict.fromkeys([WIDTH, HEIGHT, CHANNELS, LABEL], "int64_list"),
}
BACKGROUND_FEATURES = {
    BG_FILENAME: "bytes_list",
    BG_IMAGE: "bytes_list",
    BG_LABEL: "int64_list",
}


def build_feature_entry(name: Column | str, field: str, values: Column) -> Column:
    """Build an entry with the array ``values`` in its ``field`` list. Text is stored as UTF-8."""
    struct_args = [lit("name"), lit(name)]
    for list_field, list_type in LIST_TYPES.items():
        field_value = (
            values.cast(list_type)
            if list_field == field
            else expr(f"CAST(NULL AS {list_type})")
        )
        struct_args += [lit(list_field), field_value]
    return named_struct(*struct_args)


def build_image_entries(values: dict[str, Column | str | int]) -> Column:
    """Build single-valued base or background features from columns or constants."""
    fields = BASE_FEATURES | BACKGROUND_FEATURES
    return array(
        *(
            build_feature_entry(name, fields[name], array(lit(values[name])))
            for name in values
        )
    )


def build_constant_entries(arguments: Column | Sequence[str]) -> Column:
    """Build text features from ``name=text`` items, splitting on the first ``=``.

    Items without an ``=`` are ignored.
    """

    def parse_item(item: Column) -> Column:
        key_value = split(item, "=", 2)
        return build_feature_entry(key_value[0], "bytes_list", array(key_value[1]))

    if isinstance(arguments, Column):
        return transform(
            F.filter(arguments, lambda item: item.contains("=")), parse_item
        )
    # An array of literals can be constant-folded, whereas a transform would run for every row.
    return array(*(parse_item(lit(item)) for item in arguments if "=" in item)).cast(
        FEATURES_TYPE
    )


def find(name: str) -> Column:
    """Return the last entry with this name in the ``features`` column, or null if there is none."""
    position_from_end = array_position(reverse("features.name"), name)
    return get("features", (size("features") - position_from_end).cast("int"))


def get_first_value(name: str, field: str) -> Column:
    """Return a feature's first value, or null if it is missing, empty or of a different type."""
    return get(find(name)[field], 0)


def get_int64_value(name: str) -> Column:
    return get_first_value(name, "int64_list")


def get_bytes_value(name: str) -> Column:
    return get_first_value(name, "bytes_list")


def get_text_value(name: str) -> Column:
    """Return a feature's first bytes value as a string, or null if it is not valid UTF-8."""
    return try_decode_utf8(get_bytes_value(name))


def try_decode_utf8(raw_bytes: Column) -> Column:
    """Decode bytes to a string, returning null if they are not valid UTF-8."""
    return try_validate_utf8(raw_bytes.cast("string"))


def kind(feature: Column) -> Column:
    """Return the feature's value type: ``bytes``, ``float``, ``int64`` or ``none``."""
    kinds = [
        when(feature[field].isNotNull(), field.removesuffix("_list"))
        for field in LIST_TYPES
    ]
    return coalesce(*kinds, lit("none"))


def count_values(feature: Column) -> Column:
    """Return the length of an entry's value list, or 0 if it has none."""
    return coalesce(*(array_size(feature[field]) for field in LIST_TYPES), lit(0))


def count_distinct_names() -> Column:
    """Count the distinct feature names in the ``features`` column."""
    return array_size(array_distinct("features.name"))


def digest(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest, so images can be compared without shuffling them."""
    return unhex(sha2(content, 256))


def replace_with_digests(names: Sequence[str]) -> Column:
    """Return the ``features`` column with the named features' bytes replaced by their digests."""

    def digest_if_selected(feature: Column) -> Column:
        digests = transform(feature["bytes_list"], digest)
        is_selected = feature["name"].isin(*names)
        return when(is_selected, feature.withField("bytes_list", digests)).otherwise(
            feature
        )

    return transform("features", digest_if_selected)


def fingerprint() -> Column:
    """Hash the ``features`` column, ignoring entry order and overridden entries."""
    reversed_entries = reverse("features")
    effective_entries = F.filter(
        reversed_entries,
        lambda entry, i: array_position(reversed_entries["name"], entry["name"])
        == i + 1,
    )
    hashes = transform(effective_entries, lambda entry: xxhash64(kind(entry), entry))
    return xxhash64(sort_array(hashes))
