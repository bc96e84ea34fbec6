"""Queries that decode and convert HDR captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardwright.functions.paths import HDR_EXTENSIONS, has_extension
from shardwright.operators.image_options import ImageOptionsLike
from shardwright.operators.images import summarize_images, transform_images
from shardwright.plans import convert
from shardwright.queries.tables import load_table, load_tree, resolve_output_folder
from shardwright.reports import captures
from shardwright.sources.trees import FileTree, read_files, repartition_evenly
from shardwright.storage import Location


def hdr_to_jpeg(
    spark: SparkSession, tables: str, output: Location | None = None
) -> DataFrame:
    """Convert the HDR tree. Return one row per HDR file, with its JPEG if it was converted."""
    output = resolve_output_folder(spark, output)
    result = convert.hdr_to_jpeg(spark, load_tree(spark, tables, "hdr_files"), output)
    converted = read_files(result.written, output, "out_path", "jpeg").selectExpr(
        "rel_path",
        "out_path",
        "'converted' AS outcome",
        "width",
        "height",
        "mean_level",
        "jpeg",
    )
    skipped = result.report.skipped.select("rel_path", "out_path", "outcome")
    skipped = skipped.replace("no_content", "unreadable", "outcome")
    return converted.unionByName(skipped, allowMissingColumns=True)


def _convert_and_read_jpegs(
    spark: SparkSession, tables: str, output: Location | None, options: ImageOptionsLike
) -> DataFrame:
    output = resolve_output_folder(spark, output)
    result = convert.hdr_to_jpeg(
        spark, load_tree(spark, tables, "hdr_files"), output, options
    )
    return read_files(result.written, output, "out_path", "jpeg")


def hdr_to_jpeg_with_options(
    spark: SparkSession, tables: str, output: Location | None = None
) -> DataFrame:
    """Convert the HDR tree into tone-mapped 32x24 training images."""
    return _convert_and_read_jpegs(
        spark, tables, output, ["-tonemap", "-sample 32x24!"]
    ).select(
        "out_path", "rel_path", "source_width", "source_height", "mean_level", "jpeg"
    )


def hdr_to_jpeg_free_options(
    spark: SparkSession, tables: str, output: Location | None = None
) -> DataFrame:
    """Convert the HDR tree into retouched previews using a single option string."""
    options = """-local-tonemap 2 -blur 0x0.5 -filter lanczos -resize 75% -unsharp 0x1+0.6
                 -level 1%,95%,1.1 -modulate 100,115 -quality 90"""
    size_columns = ["source_width", "source_height", "width", "height"]
    return _convert_and_read_jpegs(spark, tables, output, options).select(
        "out_path", "rel_path", *size_columns, "mean_level", "jpeg"
    )


def refresh_jpeg_tree(
    spark: SparkSession, tables: str, output: Location | None = None
) -> DataFrame:
    """Convert the HDR tree, then apply the uploads. Return one row per JPEG in the final tree."""
    output = resolve_output_folder(spark, output)
    tree = convert.IncrementalJpegTree(spark, output / "jpeg", output / "state")
    tree.convert(load_tree(spark, tables, "hdr_files"))
    tree.apply_uploads(load_table(spark, tables, "hdr_uploads"))
    versions = (
        tree.versions().drop("uploaded_at").replace("converted", "kept", "action")
    )
    return read_files(repartition_evenly(versions), output / "jpeg", "out_path", "jpeg")


def _load_hdr_files(spark: SparkSession, tables: str) -> FileTree:
    files = load_tree(spark, tables, "hdr_files").where(has_extension(HDR_EXTENSIONS))
    return files.transform(lambda df: df.select("rel_path", "content"))


def transform_geometry(spark: SparkSession, tables: str) -> DataFrame:
    """Return each capture's linear pixels after cropping, flipping, rotating and downsampling."""
    options = ["-crop 256x192+2+1", "-flip", "-rotate 90", "-sample 2/3", "-flop"]
    files = _load_hdr_files(spark, tables)
    # Deduplicate before decoding, because decoded pixels are larger than the source files.
    images = transform_images(files.once(files.read(), "rel_path"), options)
    return images.where("outcome = 'ok'").drop("outcome")


def transform_tones(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize each capture's greyscale values after tone mapping and gamma correction.

    Pass the same options to :func:`transform_images` to get the pixel data.
    """
    files = _load_hdr_files(spark, tables)
    summaries = summarize_images(files.read(), ["-tonemap", "-gamma 2.2", "-greyscale"])
    return files.once(summaries.where("outcome = 'ok'").drop("outcome"), "rel_path")


def approx_hdr_luminance(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the luminance range per capture directory, to help choose tone-mapping options."""
    return captures.hdr_luminance(load_tree(spark, tables, "hdr_files"))


def conversion_backlog(spark: SparkSession, tables: str) -> DataFrame:
    """Find converted JPEGs that are missing, stale or orphaned relative to the HDR tree."""
    hdr_tree, jpeg_tree = (
        load_tree(spark, tables, name) for name in ("hdr_files", "converted_files")
    )
    return captures.find_conversion_backlog(hdr_tree, jpeg_tree)


CONVERSION_BACKLOG_SQL = r"""
WITH due AS (
    SELECT rel_path[:-5] || '.jpeg' AS out_path, max(modified_at) AS captured_at
    FROM hdr_files
    WHERE rel_path ILIKE '%.hdr'
    GROUP BY ALL
), done AS (
    SELECT DISTINCT rel_path AS out_path, modified_at AS converted_at
    FROM converted_files
    WHERE rel_path LIKE '%.jpeg'
)
SELECT out_path,
       if(converted_at IS NULL, 'missing', if(captured_at IS NULL, 'orphan', 'stale')) AS status,
       captured_at, converted_at
FROM due FULL JOIN done USING (out_path)
WHERE (converted_at >= captured_at) IS NOT TRUE
"""
