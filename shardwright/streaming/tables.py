"""Streaming jobs that incrementally maintain background pairs, class samples and daily counts.

Files are reduced to narrow rows before the first shuffle, so image bytes never enter the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr, when

from shardwright.defaults import (
    BACKGROUND_MARKER,
    DEFAULT_QUOTA,
    DEFAULT_REMAP,
    DEFAULT_SEED,
)
from shardwright.functions import paths
from shardwright.operators import sampling
from shardwright.operators.images import probe_jpeg
from shardwright.operators.inspection import inspect_images
from shardwright.operators.joins import salted_join
from shardwright.operators.numbering import require_positive
from shardwright.operators.selection import matches_path_filter
from shardwright.sinks.batch_table import BatchTable
from shardwright.sources.trees import TableTree, scan_class_dirs
from shardwright.storage import Location
from shardwright.streaming.arrivals import deduplicate_by_path
from shardwright.streaming.base import StreamingJob


class _UpsertStream(StreamingJob):
    """Upserts the changed rows of a streaming aggregation into a keyed table."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, state: Location, schema: str, key: list[str]
    ):
        super().__init__(spark, state)
        self._table = BatchTable(spark, self.state / "table", schema, key)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.apply(batch_id, batch_df)

    def results(self) -> DataFrame:
        return self._table.read().drop("batch_id")


class ArrivalReportStream(_UpsertStream):
    """Counts image files by day, folder and packing outcome. Late files update earlier days."""

    def __init__(self, spark: SparkSession, state: Location):
        schema = "day date, folder string, outcome string, n_files bigint, total_bytes bigint"
        super().__init__(spark, state, schema, ["day", "folder", "outcome"])

    def prepare(self, arrivals_df: DataFrame) -> DataFrame:
        source_tree = TableTree(arrivals_df, has_copies=False)
        keep_columns = ["folder", "modified_at", "size_bytes"]
        inspected_df = inspect_images(source_tree, keep=keep_columns, one_pass=True)
        day = expr("date(modified_at) AS day")
        folder = expr("coalesce(folder, '') AS folder")
        return (
            deduplicate_by_path(inspected_df, is_thinned=True)
            .groupBy(day, folder, "outcome")
            .agg(count("*").alias("n_files"), F.sum("size_bytes").alias("total_bytes"))
        )


class BackgroundPairStream(_UpsertStream):
    """Maintains one row per packable image, joined to its background in either arrival order."""

    def __init__(
        self,
        spark: SparkSession,
        state: Location,
        remap: str = DEFAULT_REMAP,
        exclude: str | None = BACKGROUND_MARKER,
    ):
        paths.validate_remap(remap)
        schema = "rel_path string, image_md5 string, bg_filename string, bg_md5 string"
        super().__init__(spark, state, schema, ["rel_path"])
        self._remap = remap
        self._exclude = exclude

    def prepare(self, arrivals_df: DataFrame) -> DataFrame:
        """Match images to backgrounds by grouping on the background path.

        Every file emits a candidate background row keyed by its own path, and every image emits a
        lookup row keyed by its remapped path. A group holds only the few paths that remap to the
        same name, and both aggregates are unaffected by duplicates.
        """
        non_null_df = arrivals_df.where("content IS NOT NULL")
        files_df = probe_jpeg(
            non_null_df.selectExpr("rel_path", "md5(content) AS digest", "content")
        )
        is_jpeg = expr("outcome = 'ok'") & paths.has_extension(paths.JPEG_EXTENSIONS)
        bg_path = when(
            is_jpeg & matches_path_filter("", self._exclude),
            paths.apply_remap(self._remap),
        )
        stack_expr = """stack(2, rel_path, digest, NULL,
                                        target, NULL, struct(rel_path, digest AS image_md5))"""
        return (
            files_df.withColumn("target", bg_path)
            .selectExpr(f"{stack_expr} AS (place, offer, request)")
            .where("place IS NOT NULL")
            .groupBy("place")
            .agg(F.max("offer").alias("bg_md5"), collect_set("request").alias("images"))
            .selectExpr(
                "inline(images)",
                "if(bg_md5 IS NULL, NULL, place) AS bg_filename",
                "bg_md5",
            )
        )


class ClassSampleStream(StreamingJob):
    """Maintains a class-balanced sample identical to what a merge would select from the same files.

    A file that was left out of the sample can never re-enter it when more files arrive. Each batch
    is therefore sampled only with the files previously selected for its classes, not all files seen.
    """

    _DRAWS = "class_id bigint, draw_idx bigint, class_size bigint, epoch bigint, rel_path string"

    def __init__(
        self,
        spark: SparkSession,
        state: Location,
        quota: int = DEFAULT_QUOTA,
        seed: int = DEFAULT_SEED,
    ):
        require_positive(quota=quota)
        super().__init__(spark, state)
        self._quota = quota
        self._seed = seed
        self._draws = BatchTable(
            spark, self.state / "draws", self._DRAWS, ["class_id", "draw_idx"]
        )

    def prepare(self, arrivals_df: DataFrame) -> DataFrame:
        class_files_df = scan_class_dirs(self.spark, arrivals_df).rows
        return deduplicate_by_path(class_files_df.select("rel_path", "class_id"))

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_df = self._draws.read(before=batch_id).where("epoch = 0")
        previous_sizes_df = previous_df.where("draw_idx = 0").selectExpr(
            "class_id", "class_size AS before"
        )
        sizes_df = (
            sampling.compute_class_sizes(batch_df)
            .join(previous_sizes_df, "class_id", "left")
            .selectExpr("class_id", "class_size + coalesce(before, 0) AS class_size")
        )
        selected_df = salted_join(
            previous_df, sizes_df, ["class_id"], "semi", self._quota
        )
        candidates_df = batch_df.unionByName(selected_df.select("rel_path", "class_id"))
        sample_df = sampling.balance_classes(
            candidates_df, ["rel_path"], self._quota, self._seed
        )
        updates_df = salted_join(
            sample_df.drop("class_size"), sizes_df, ["class_id"], "inner", self._quota
        )
        self._draws.apply(batch_id, updates_df)

    def results(self) -> DataFrame:
        return self._draws.read().drop("batch_id")
