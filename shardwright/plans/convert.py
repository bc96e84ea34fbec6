"""Convert directory trees of HDR captures into mirrored trees of JPEG files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    endswith,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    md5,
    struct,
    when,
)

from shardwright.formats.conversion_note import HEADER_READ_BYTES, ConversionNote
from shardwright.functions.paths import HDR_EXTENSIONS, has_extension
from shardwright.operators.image_options import ImageOptions, ImageOptionsLike
from shardwright.operators.images import convert_hdr
from shardwright.operators.selection import filter_extension, with_output_path
from shardwright.plans.results import JobResult, Report
from shardwright.scratch import materialize, materialize_measured
from shardwright.sinks.batch_table import BatchTable
from shardwright.sinks.files import write_files
from shardwright.sources.trees import (
    FileTree,
    Source,
    TableTree,
    open_tree,
    scan_files,
    repartition_evenly,
)
from shardwright.storage import Folder, Location
from shardwright.tasks import make_io_starmap, map_steps, row_step

UPLOADS_SCHEMA = (
    "upload_id bigint, rel_path string, uploaded_at timestamp_ntz, content binary"
)

_METRIC_COLUMNS = (
    "source_width",
    "source_height",
    "width",
    "height",
    "mean_level",
    "jpeg_bytes",
)
_PROVENANCE_SCHEMA = """note struct<source_md5: string, source_bytes: bigint, source_width: int,
    source_height: int, width: int, height: int, mean_level: double, jpeg_bytes: bigint>"""


def hdr_to_jpeg(
    spark: SparkSession,
    source: Source,
    output: Location,
    options: ImageOptionsLike = (),
    resume: bool = False,
    checksums: bool = False,
) -> JobResult:
    """Write ``<folder>/<name>.jpeg`` for every readable ``<folder>/<name>.hdr``.

    Extensions are case-insensitive, so ``a.hdr`` and ``a.HDR`` map to the same output path. The
    readable path that sorts last takes precedence, and the others are reported as ``superseded``.

    ``resume`` skips each complete JPEG whose provenance metadata matches the current source and
    ``options``, and converts only the rest. Skipped files are flagged in the ``kept`` column. With
    ``checksums``, both trees are read in full instead of relying on modification times and sizes.
    This also detects corrupt JPEGs and sources that were replaced without a timestamp change.
    """
    options = ImageOptions.parse(options)
    output = Folder(output)
    captures = open_tree(spark, source).where(has_extension(HDR_EXTENSIONS))
    up_to_date = None
    if resume and not output.is_empty():
        files = materialize(_mark_up_to_date(captures, output, options, checksums))
        captures = captures.restrict_to(files.where("NOT kept"))
        up_to_date = files.where("kept")

    # Lowercase ".hdr" sorts last, so those files can be written before resolving path collisions.
    has_lowercase_ext = endswith("rel_path", lit(".hdr"))
    jpeg = col("jpeg")
    columns = {
        "content": when(has_lowercase_ext, jpeg),
        "jpeg": when(~has_lowercase_ext, jpeg),
        "kept": lit(False),
    }
    first_pass = write_files(
        _convert_in_scan(captures, options).withColumns(columns), output
    )
    if up_to_date is not None:
        first_pass = first_pass.unionByName(up_to_date, allowMissingColumns=True)
    second_pass = _mark_superseded(first_pass).withColumn(
        "jpeg", expr("if(outcome = 'ok', jpeg, NULL)")
    )
    report = Report.of("convert", write_files(second_pass, output, content="jpeg"))
    return JobResult(report.accepted, [report])


def _mark_up_to_date(
    captures: FileTree, output: Folder, options: ImageOptions, checksums: bool
) -> DataFrame:
    """Return one row per HDR file, with ``kept`` set if it does not need converting.

    That is the case if its JPEG is up to date and was generated from this file or from a colliding
    path that sorts later. As in a build tool, a file counts as unchanged if it has the recorded
    size and is older than its JPEG. Otherwise, or if output paths collide or ``checksums`` is set,
    its MD5 digest is compared. No images are decoded.
    """
    files = with_output_path(
        captures.names(*captures.rows.drop("rel_path", "content").columns)
    )
    out_path_window = Window.partitionBy("out_path")
    with_provenance = files.join(
        _read_provenance(captures.spark, output, options, checksums), "out_path", "left"
    )
    metadata_matches = expr(
        "size_bytes = note.source_bytes AND modified_at < written_at"
    )
    is_unchanged = (
        count("*").over(out_path_window) == 1
    ) & metadata_matches.eqNullSafe(True)
    with_provenance, n_to_verify = materialize_measured(
        with_provenance.withColumn(
            "is_doubtful", isnotnull("note") & (~is_unchanged | checksums)
        ),
        count_if("is_doubtful"),
    )
    is_source = isnotnull("note")
    if n_to_verify:
        to_verify = captures.narrow_to(with_provenance.where("is_doubtful")).read()
        digests = captures.once(
            to_verify.select("rel_path", md5("content").alias("md5"))
        )
        with_provenance = with_provenance.join(digests, "rel_path", "left")
        is_source &= expr("NOT is_doubtful OR md5 = note.source_md5")

    source_path = F.max(when(is_source, col("rel_path"))).over(out_path_window)
    is_up_to_date = (col("rel_path") <= source_path).eqNullSafe(True).alias("kept")
    metrics = (
        when(is_source, col("note")[name]).alias(name) for name in _METRIC_COLUMNS
    )
    return with_provenance.select(
        *files.columns, lit("ok").alias("outcome"), is_up_to_date, *metrics
    )


def _read_provenance(
    spark: SparkSession, output: Folder, options: ImageOptions, checksums: bool
) -> DataFrame:
    """Return ``out_path``, ``written_at`` and ``note`` for complete JPEGs matching ``options``."""
    expected_digest = options.digest

    def read_note(rel_path: str, size_bytes: int):
        content = (
            output.read(rel_path, length=None if checksums else HEADER_READ_BYTES)
            or b""
        )
        note = ConversionNote.read(content, size_bytes)
        if (
            note
            and note.options_digest == expected_digest
            and (not checksums or note.vouches_for(content))
        ):
            yield (note._asdict() | {"jpeg_bytes": size_bytes},)

    jpegs = scan_files(spark, output).rows.where(endswith("rel_path", lit(".jpeg")))
    step = row_step(
        read_note,
        ["rel_path", "size_bytes"],
        _PROVENANCE_SCHEMA,
        call_each=make_io_starmap(spark, output),
    )
    return map_steps(repartition_evenly(jpegs), step).selectExpr(
        "rel_path AS out_path", "modified_at AS written_at", "note"
    )


def convert_in_table(
    tree: FileTree, options: ImageOptionsLike = ()
) -> tuple[TableTree, Report]:
    """Convert like :func:`hdr_to_jpeg`, but store the JPEGs in a scratch table instead of files."""
    captures = tree.where(has_extension(HDR_EXTENSIONS))
    converted = materialize(_mark_superseded(_convert_in_scan(captures, options)))
    jpegs = converted.where("outcome = 'ok'").selectExpr(
        "out_path AS rel_path", "jpeg AS content"
    )
    return TableTree(jpegs, has_copies=False), Report.of(
        "convert", converted.drop("jpeg")
    )


def _convert_in_scan(tree: FileTree, options: ImageOptionsLike) -> DataFrame:
    """Convert files in the scan stage, so that any shuffle moves only the much smaller JPEGs."""
    converted = convert_hdr(tree.read(), options)
    with_size = converted.withColumn("jpeg_bytes", expr("bigint(octet_length(jpeg))"))
    return with_output_path(tree.once(with_size, "rel_path"))


def _mark_superseded(converted: DataFrame) -> DataFrame:
    """For each ``out_path``, mark all readable files but the last by path as ``superseded``.

    Window partitions are small, as a three-letter extension has only eight case variants.
    """
    is_ok = expr("outcome = 'ok'")
    max_path = F.max(when(is_ok, col("rel_path"))).over(Window.partitionBy("out_path"))
    outcome = when(is_ok & (col("rel_path") < max_path), "superseded").otherwise(
        col("outcome")
    )
    return converted.withColumn("outcome", outcome)


class IncrementalJpegTree:
    """A JPEG tree that is updated incrementally as HDR files are added or overwritten.

    A table in ``state`` tracks the source version of each JPEG.
    """

    _VERSIONS = """out_path string, action string, rel_path string, upload_id bigint,
                   uploaded_at timestamp_ntz, width int, height int, mean_level double"""

    def __init__(
        self,
        spark: SparkSession,
        output: Location,
        state: Location,
        options: ImageOptionsLike = (),
    ):
        self._spark = spark
        self._output = Folder(output)
        self._options = ImageOptions.parse(options)
        self._versions = BatchTable(
            spark, Folder(state) / "versions", self._VERSIONS, ["out_path"]
        )

    def versions(self) -> DataFrame:
        """Return each JPEG's source and last ``action``: converted, inserted or updated."""
        return self._versions.read().drop("batch_id")

    def convert(self, source: Source) -> JobResult:
        """Run the initial full conversion. Any upload counts as newer than these files."""
        if self._versions.next_batch_id():
            raise FileExistsError(
                f"{self._output} is already converted; apply uploads instead"
            )
        result = hdr_to_jpeg(self._spark, source, self._output, self._options)
        self._versions.apply(0, result.written.withColumn("action", lit("converted")))
        return result

    def apply_uploads(self, uploads: DataFrame) -> JobResult:
        """Upsert the latest readable upload for each path, if it is newer than the stored version.

        ``uploads`` follows :data:`UPLOADS_SCHEMA`. Ordering, batching and duplicates do not affect
        the final tree. Files are written before their versions are committed, so an interrupted
        run can be recovered by applying the same uploads again.
        """
        files = filter_extension(uploads, HDR_EXTENSIONS)
        converted = materialize(with_output_path(convert_hdr(files, self._options)))
        outcomes = converted.select("upload_id", "rel_path", "outcome").distinct()
        version = struct("uploaded_at", "upload_id")
        stored_versions = self._versions.read(matching=converted).select(
            "out_path", version.alias("known")
        )
        # Unlike a window, an aggregate reduces a path's uploads map-side, before the shuffle.
        changes = (
            converted.where("outcome = 'ok'")
            .groupBy("out_path")
            .agg(
                max_by(struct(*converted.drop("out_path").columns), version).alias(
                    "newest"
                )
            )
            .select("out_path", "newest.*")
            .join(stored_versions, "out_path", "left")
            .where(isnull("known") | (version > col("known")))
            .withColumn("action", expr("if(known IS NULL, 'inserted', 'updated')"))
            .drop("known", "outcome")
        )
        written = write_files(changes, self._output, content="jpeg")
        self._versions.apply(self._versions.next_batch_id(), written)
        return JobResult(written, [Report.of("uploads", outcomes)])
