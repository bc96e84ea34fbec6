"""Streaming jobs that publish files: converting, packing and splitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from shardwright.functions.class_filters import parse_class_filter
from shardwright.functions.paths import SHARD_EXTENSIONS
from shardwright.operators.image_options import ImageOptionsLike
from shardwright.operators.selection import filter_extension
from shardwright.plans.convert import IncrementalJpegTree
from shardwright.plans.pack import PackOptions, plan_packing
from shardwright.plans.results import Report
from shardwright.plans.split import FIRST_FREE_SCHEMA, select_records, write_by_class
from shardwright.sinks.batch_table import BatchTable
from shardwright.sinks.shards import POSITION_COLUMNS, write_sorted_shards
from shardwright.sources.trees import TableTree
from shardwright.storage import Folder, Location
from shardwright.streaming.arrivals import deduplicate_by_path
from shardwright.streaming.base import StreamingJob


class ConvertStream(StreamingJob):
    """Updates a JPEG tree from a stream of HDR uploads, using each file's latest readable version.

    It shares ``state`` with :class:`IncrementalJpegTree`, so it can resume from a converted tree.
    """

    is_stateful = False

    def __init__(
        self,
        spark: SparkSession,
        output: Location,
        state: Location,
        options: ImageOptionsLike = (),
    ):
        super().__init__(spark, state)
        self._tree = IncrementalJpegTree(spark, output, state, options)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        self._tree.apply_uploads(batch_df)

    def results(self) -> DataFrame:
        return self._tree.versions()


class PackStream(StreamingJob):
    """Packs each incoming image into a shard exactly once.

    Shard numbering continues across batches, and each batch writes at most one partial shard.
    The results list every selected image with its outcome and, if packed, its shard and position.
    """

    _IMAGES = f"rel_path string, outcome string, shard string, {POSITION_COLUMNS}"

    def __init__(
        self,
        spark: SparkSession,
        output: Location,
        state: Location,
        options: PackOptions = PackOptions(),
    ):
        if options.include_background:
            raise ValueError(
                "a background may arrive after its shard is published; add it later"
            )
        super().__init__(spark, state)
        self._output = _claim_output_folder(output, self.state)
        self._options = options
        self._images = BatchTable(spark, self.state / "images", self._IMAGES)
        self._series = BatchTable(
            spark, self.state / "series", "prefix string, n_shards bigint", ["prefix"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_by_path(self._options.choose(stream_df))

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        prefix = lit(self._options.prefix)
        series_row = (
            self._series.read(before=batch_id).where(col("prefix") == prefix).first()
        )
        first_shard_id = series_row.n_shards if series_row else 0
        plan = plan_packing(
            TableTree(batch_df, has_copies=False), self._options, first_shard_id
        )
        written_df = write_sorted_shards(plan.load(plan.places), self._output)
        shard_count_df = written_df.groupBy(prefix.alias("prefix")).agg(
            expr("max(shard_id) + 1 AS n_shards")
        )
        self._series.apply(batch_id, shard_count_df)
        self._images.apply(batch_id, _union_skipped(written_df, plan.reports[-1]))

    def results(self) -> DataFrame:
        return self._images.read()


class SplitStream(StreamingJob):
    """Splits each incoming shard exactly once, numbering files per class without gaps.

    Numbering continues across batches. The results list every frame with its outcome and, if
    copied, its output file in ``shard``.
    """

    _RECORDS = f"""rel_path string, record_idx bigint, outcome string,
                   class_id bigint, class_idx bigint, shard string, {POSITION_COLUMNS}"""

    def __init__(
        self,
        spark: SparkSession,
        output: Location,
        state: Location,
        class_filter: str = "",
    ):
        parse_class_filter(class_filter)
        super().__init__(spark, state)
        self._output = _claim_output_folder(output, self.state)
        self._class_filter = class_filter
        self._records = BatchTable(spark, self.state / "records", self._RECORDS)
        self._classes = BatchTable(
            spark, self.state / "classes", FIRST_FREE_SCHEMA, ["class_id"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_by_path(
            filter_extension(stream_df, SHARD_EXTENSIONS).select("rel_path", "content")
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        tree = TableTree(batch_df, has_copies=False)
        report = select_records(tree, self._class_filter)
        start_indices_df = self._classes.read(before=batch_id)
        written_df = write_by_class(
            tree, report.accepted, self._output, start_indices_df
        )
        next_indices_df = written_df.groupBy("class_id").agg(
            expr("max(class_idx) + 1 AS first_free")
        )
        self._classes.apply(batch_id, next_indices_df)
        self._records.apply(batch_id, _union_skipped(written_df, report))

    def results(self) -> DataFrame:
        return self._records.read()


def _claim_output_folder(output: Location, state: Folder) -> Folder:
    """Return the output folder, requiring it to be empty if the stream has no existing state.

    A new stream starts numbering at 0 and would overwrite files from another run.
    """
    if state.is_empty() and not Folder(output).is_empty():
        raise FileExistsError(
            f"{Folder(output)} is in use, but not by the stream in {state}"
        )
    return Folder(output)


def _union_skipped(written_df: DataFrame, report: Report) -> DataFrame:
    accepted_df = written_df.withColumn("outcome", lit("ok"))
    return accepted_df.unionByName(report.skipped, allowMissingColumns=True)
