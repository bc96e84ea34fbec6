"""Reports on trees of HDR and JPEG captures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    contains,
    endswith,
    expr,
    inline,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from shardwright.defaults import BACKGROUND_MARKER, DEFAULT_REMAP
from shardwright.formats import jpeg
from shardwright.functions import paths
from shardwright.operators import images
from shardwright.operators.selection import with_output_path, matches_path_filter
from shardwright.scratch import materialize
from shardwright.sources.trees import FileTree


def find_conversion_backlog(hdr_tree: FileTree, jpeg_tree: FileTree) -> DataFrame:
    """Find JPEGs that are out of sync with the HDR tree, using only paths and modification times.

    A JPEG is ``missing``, ``stale`` if an HDR file that maps to it is newer, or an ``orphan`` if
    none maps to it. Up-to-date JPEGs are omitted. No files are opened, so the JPEG of an
    unreadable capture remains in the backlog.
    """
    hdr_files = with_output_path(
        hdr_tree.rows.where(paths.has_extension(paths.HDR_EXTENSIONS))
    )
    expected = hdr_files.groupBy("out_path").agg(
        F.max("modified_at").alias("captured_at")
    )
    jpegs = jpeg_tree.where(endswith("rel_path", lit(".jpeg"))).names("modified_at")
    status_expr = """CASE WHEN converted_at IS NULL THEN 'missing'
                     WHEN captured_at IS NULL THEN 'orphan'
                     WHEN converted_at < captured_at THEN 'stale' END AS status"""
    return (
        expected.join(jpegs.toDF("out_path", "converted_at"), "out_path", "full")
        .selectExpr("out_path", status_expr, "captured_at", "converted_at")
        .where("status IS NOT NULL")
    )


def jpeg_headers(tree: FileTree) -> DataFrame:
    """Return each JPEG's dimensions and layout, or the reason its header is unreadable."""
    files = tree.where(paths.has_extension(paths.JPEG_EXTENSIONS)).read(
        suffices=jpeg.read_header
    )
    return tree.once(images.probe_jpeg(files.select("rel_path", "folder", "content")))


def background_coverage(
    tree: FileTree, remap: str = DEFAULT_REMAP, exclude: str | None = BACKGROUND_MARKER
) -> DataFrame:
    """Count the images eligible for packing by background status, per capture folder.

    An image is either its own background, has a missing, broken or differently sized background,
    or is paired. Orphans are JPEG files named like a background that no image maps to.
    """
    paths.validate_remap(remap)
    headers = materialize(jpeg_headers(tree))
    foregrounds = headers.where(
        expr("outcome = 'ok'") & matches_path_filter("", exclude)
    )
    pairs = foregrounds.alias("fg").join(
        headers.alias("bg"),
        paths.apply_remap(remap, "fg.rel_path") == col("bg.rel_path"),
        "full",
    )
    fg_verdict = expr("""CASE WHEN fg.rel_path IS NULL THEN NULL
                WHEN fg.rel_path = bg.rel_path THEN 'self'
                WHEN coalesce(bg.outcome, 'no_content') = 'no_content' THEN 'missing'
                WHEN bg.outcome != 'ok' THEN 'broken'
                WHEN fg.width != bg.width OR fg.height != bg.height THEN 'other_size'
                ELSE 'paired' END""")
    is_orphan = isnull("fg.rel_path") & contains(
        "bg.rel_path", lit(remap.partition(":")[2])
    )
    # A foreground and its background may be in different folders, so count each under its own.
    side_structs = [
        struct(f"{side}.rel_path", f"{side}.folder", side_verdict.alias("verdict"))
        for side, side_verdict in (
            ("fg", fg_verdict),
            ("bg", when(is_orphan, "orphans")),
        )
    ]
    verdicts = ("self", "missing", "broken", "other_size", "paired", "orphans")
    return (
        pairs.select(inline(array(*side_structs)))
        .where("rel_path IS NOT NULL")
        .groupBy(expr("coalesce(folder, '') AS folder"))
        .agg(
            expr("count_if(verdict != 'orphans') AS n_foregrounds"),
            *(
                expr(f"count_if(verdict = '{verdict}') AS n_{verdict}")
                for verdict in verdicts
            ),
        )
    )


def hdr_luminance(
    tree: FileTree, percentiles: Sequence[int] = (5, 50, 99)
) -> DataFrame:
    """Compute luminance percentiles (within 1%) and clipped pixel counts per capture folder.

    Images are reduced to histograms map-side, so no pixel data is shuffled and a folder of any
    size aggregates to at most a few thousand bins.
    """
    files = tree.where(paths.has_extension(paths.HDR_EXTENSIONS)).read()
    contents = files.select(
        "rel_path", expr("coalesce(folder, '') AS folder"), "content"
    )
    histograms = tree.once(
        images.compute_luminance_histograms(contents).where("outcome = 'ok'"),
        "rel_path",
    )
    # Attribute per-image totals to the image's first bin so that they are counted only once.
    bins = (
        histograms.select(
            "folder", "n_clipped", posexplode(arrays_zip("bins", "counts"))
        )
        .groupBy("folder", col("col.bins").alias("bin"))
        .agg(
            F.sum("col.counts").alias("n_pixels"),
            expr("count_if(pos = 0) AS n_images"),
            expr("sum(if(pos = 0, n_clipped, 0)) AS n_clipped"),
        )
    )
    window = Window.partitionBy("folder")
    cumulative_pct = (
        100
        * F.sum("n_pixels").over(window.orderBy("bin"))
        / F.sum("n_pixels").over(window)
    )
    luminance = expr(
        f"if(bin = {images.BLACK_BIN}, 0D, pow({images.LUMINANCE_STEP}, bin))"
    )
    return (
        bins.withColumn("reached", cumulative_pct)
        .groupBy("folder")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_images", "n_pixels", "n_clipped")
            ),
            *(
                F.min(when(col("reached") >= p, luminance)).alias(f"p{p:02d}")
                for p in percentiles
            ),
        )
    )
