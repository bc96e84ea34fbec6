"""Conversions between typed columns, the ``features`` column and serialized Example records."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    concat,
    exists,
    expr,
    get,
    isnull,
    lit,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from shardwright.defaults import DEFAULT_BACKGROUND_LABEL, DEFAULT_LABEL
from shardwright.formats import example
from shardwright.functions import features as feat
from shardwright.tasks import Batches, BatchStep, map_steps, row_step

DECODED_SCHEMA = f"features {feat.FEATURES_TYPE}, n_features int"


def encode_examples(rows: DataFrame, *then: BatchStep) -> DataFrame:
    """Serialize ``features``, replacing it with ``record``. Deterministic; nulls stay null.

    Any steps in ``then`` run on the records in the same Python pass.
    """

    def encode(batches: Batches):
        for batch in batches:
            yield batch, [example.encode(pc.list_slice(batch["features"], 1))]

    # Spark's Arrow writer takes quadratic time over a run of null lists, such as the float lists of
    # images. Prepend a sentinel with all three lists set to break each run; encode() slices it off.
    sentinel = "array(struct('' AS name, array(), array(), array()))"
    padded = concat(expr(sentinel).cast(feat.FEATURES_TYPE), "features")
    step = BatchStep(encode, "record binary", drop=["features"])
    return map_steps(rows.withColumn("features", padded), step, *then)


def decode_examples(rows: DataFrame, names: Collection[str] | None = None) -> DataFrame:
    """Replace ``record`` with ``features`` and ``n_features``, both null for an invalid Example.

    If ``names`` is given, other features are counted but not loaded.
    """

    def decode(record: bytes | None):
        yield example.decode(record, names)

    return map_steps(
        rows, row_step(decode, ["record"], DECODED_SCHEMA, drop=["record"])
    )


def extract_label(rows: DataFrame, name: str = feat.LABEL) -> DataFrame:
    """Add ``class_id``, the first int64 value of the label feature, and drop rows without one."""
    return rows.withColumn("class_id", feat.get_int64_value(name)).where(
        "class_id IS NOT NULL"
    )


def build_image_features(
    images: DataFrame, label: Column | int = DEFAULT_LABEL
) -> DataFrame:
    """Replace ``content`` with the eight base image features.

    Also reads ``rel_path``, ``width`` and ``height``. The bytes are stored unchanged, and every
    image is declared as three-channel RGB.
    """
    values = {
        feat.COLORSPACE: "RGB",
        feat.FORMAT: "JPEG",
        feat.FILENAME: col("rel_path"),
        feat.IMAGE: col("content"),
        feat.WIDTH: col("width"),
        feat.HEIGHT: col("height"),
        feat.CHANNELS: 3,
        feat.LABEL: label,
    }
    return images.withColumn("features", feat.build_image_entries(values)).drop(
        "content"
    )


def with_features(rows: DataFrame, entries: Column) -> DataFrame:
    """Append ``entries`` to ``features``, overriding existing features with the same names."""
    return rows.withColumn("features", concat("features", entries))


def with_constant_features(rows: DataFrame, arguments: Sequence[str]) -> DataFrame:
    """Set a constant text feature for each ``name=text`` argument."""
    return with_features(rows, feat.build_constant_entries(arguments))


def attach_background(
    rows: DataFrame, label: Column | int = DEFAULT_BACKGROUND_LABEL
) -> DataFrame:
    """Move ``bg_filename`` and ``bg_content`` into the three background features.

    Rows with null ``bg_content`` keep their features. The content is not validated as an image.
    """
    values = {
        feat.BG_FILENAME: col("bg_filename"),
        feat.BG_IMAGE: col("bg_content"),
        feat.BG_LABEL: label,
    }
    with_background = concat("features", feat.build_image_entries(values))
    features = when(isnull("bg_content"), col("features")).otherwise(with_background)
    return rows.withColumn("features", features).drop("bg_filename", "bg_content")


def _element_type(data_type: DataType) -> DataType:
    return data_type.elementType if isinstance(data_type, ArrayType) else data_type


def _get_feature_list_field(field: StructField) -> str:
    element_type = _element_type(field.dataType)
    if isinstance(element_type, (StringType, BinaryType)):
        return "bytes_list"
    if isinstance(element_type, (FloatType, DoubleType)):
        return "float_list"
    if isinstance(element_type, (IntegralType, BooleanType)):
        return "int64_list"
    raise TypeError(
        f"an Example cannot hold {field.name} {field.dataType.simpleString()}"
    )


def _quoted_column(name: str) -> Column:
    return col("`{}`".format(name.replace("`", "``")))


def has_null_element(schema: StructType) -> Column:
    """Return whether any array column contains a null element, which an Example cannot store."""
    array_columns = [
        field.name for field in schema if isinstance(field.dataType, ArrayType)
    ]
    null_checks = [exists(_quoted_column(name), isnull) for name in array_columns]
    return array_contains(array(lit(False), *null_checks), True).eqNullSafe(True)


def features_from_columns(
    schema: StructType, feature_names: Mapping[str, str]
) -> Column:
    """Build one feature per non-null column, named after it unless mapped in ``feature_names``.

    Examples store 32-bit floats, so doubles lose precision.
    """
    entries = []
    for field in schema:
        column = _quoted_column(field.name)
        values = column if isinstance(field.dataType, ArrayType) else array(column)
        entry = feat.build_feature_entry(
            feature_names.get(field.name, field.name),
            _get_feature_list_field(field),
            values,
        )
        entries.append(when(column.isNotNull(), entry))
    return array_compact(array(*entries))


def columns_from_features(
    schema: StructType, feature_names: Mapping[str, str]
) -> list[Column]:
    """Build one column per field: the whole list for an array type, otherwise its first element.

    Missing features, mismatched list types and values that cannot be cast all yield null.
    """
    return [
        _feature_to_column(field, feature_names.get(field.name, field.name))
        for field in schema
    ]


def _feature_to_column(field: StructField, feature_name: str) -> Column:
    element_type = _element_type(field.dataType)

    def convert(value: Column) -> Column:
        return (
            feat.try_decode_utf8(value)
            if isinstance(element_type, StringType)
            else value.try_cast(element_type)
        )

    values = feat.find(feature_name)[_get_feature_list_field(field)]
    if isinstance(field.dataType, ArrayType):
        return transform(values, convert).alias(field.name)
    return convert(get(values, 0)).alias(field.name)
