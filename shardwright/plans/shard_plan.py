"""Plan a numbered series of shards from metadata-only rows and write it with resume support."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    expr,
    lit,
    regexp_replace,
    sort_array,
    struct,
)

from shardwright.formats.tfrecord import FRAMING_BYTES
from shardwright.functions.paths import is_shard, manifest_path
from shardwright.plans.results import JobResult, Report
from shardwright.scratch import materialize
from shardwright.sinks.shards import with_shard_records, write_sorted_shards
from shardwright.sources.manifests import parse_manifests
from shardwright.sources.records import read_frames
from shardwright.sources.trees import FileTree, scan_files
from shardwright.storage import Folder, Location

Loader = Callable[..., DataFrame]

_FRAME_TO_PLACEMENT_COLUMNS = {
    "rel_path": "shard",
    "record_idx": "pos",
    "byte_offset": "shard_offset",
}


def frames_to_placements(frames: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return the intact frames of an output folder, with columns renamed to the placement schema."""
    intact = frames.where("status = 'intact'").withColumnsRenamed(
        _FRAME_TO_PLACEMENT_COLUMNS
    )
    return intact.select(
        *_FRAME_TO_PLACEMENT_COLUMNS.values(),
        "record_length",
        "file_bytes",
        *extra_columns,
    )


def find_correctly_copied(places: DataFrame, shards: FileTree) -> DataFrame:
    """Return the placements whose stored frame matches the length and checksum of its source."""
    join_keys = ["shard", "pos", "record_length", "checksum"]
    return frames_to_placements(read_frames(shards), "checksum").join(
        places, join_keys, "semi"
    )


@dataclass(frozen=True)
class ShardPlan:
    """An assignment of records to shards, deterministic for the same input and arguments.

    Attributes:
        places: Placements: a row per record with its ``shard`` and ``pos``, but no payload. Rows
            are counted per shard unless a ``shard_records`` column is already present.
        load: Adds the payload to those rows and arranges them for writing. It is called with
            ``prune=True`` when given only a subset of them.
        reports: The outcomes of the inputs.
        as_planned: Finds the records in existing shards that already match the plan, in the schema
            returned by :func:`frames_to_placements`.
        is_series: Whether the shards are numbered consecutively and make up the entire series.
    """

    places: DataFrame
    load: Loader
    reports: list[Report]
    as_planned: Callable[[DataFrame, FileTree], DataFrame] = find_correctly_copied
    is_series: bool = True

    def publish(self, output: Location, resume: bool = False) -> JobResult:
        """Write all shards. This is idempotent: a rerun overwrites each file with identical bytes.

        ``resume`` continues an interrupted run. A shard is skipped only if all of its records match
        this plan, so it is safe for the input and arguments to change between attempts. ``kept``
        flags the rows of skipped shards.
        """
        placements = with_shard_records(self.places)
        if not Folder(output).is_empty():
            placements = materialize(placements)
            existing_files = scan_files(placements.sparkSession, output)
            if self.is_series:
                _require_no_stale_shards(existing_files, placements)
            if resume:
                return self._finish(placements, existing_files, output)
        written = write_sorted_shards(self.load(placements), output)
        return JobResult(written.withColumn("kept", lit(False)), self.reports)

    def _finish(
        self, places: DataFrame, existing_files: FileTree, output: Location
    ) -> JobResult:
        verified_records = materialize(
            self.as_planned(places, existing_files.where(is_shard()))
        )
        complete_shards = materialize(
            _find_complete_shards(existing_files, places, verified_records)
        )
        pending = materialize(places.join(complete_shards, "shard", "anti"))
        written = write_sorted_shards(self.load(pending, prune=True), output)
        written = written.withColumn("kept", lit(False))
        locations = verified_records.select(
            *_FRAME_TO_PLACEMENT_COLUMNS.values(),
            "record_length",
            lit(True).alias("kept"),
        )
        retained = places.drop("record_length").join(complete_shards, "shard", "semi")
        retained = retained.join(locations, ["shard", "pos"]).to(
            written.schema.toNullable()
        )
        return JobResult(written.union(retained), self.reports)


def build_shard_manifests(places: DataFrame) -> DataFrame:
    """Return the expected manifest of each ``shard``: ``num_files`` and the ordered ``sources``.

    Each collected list is bounded by the shard size.
    """
    sorted_entries = sort_array(collect_list(struct("pos", "source")))
    return places.groupBy("shard").agg(
        count("*").alias("num_files"), sorted_entries["source"].alias("sources")
    )


def _find_complete_shards(
    existing_files: FileTree, places: DataFrame, verified_records: DataFrame
) -> DataFrame:
    """Return the shards with exactly their planned records and, if required, a matching manifest."""
    if "source" in places.columns:
        planned = build_shard_manifests(places).withColumn(
            "manifest_path", manifest_path("shard")
        )
        existing_manifests = parse_manifests(existing_files).withColumnRenamed(
            "record_file", "shard"
        )
        planned = planned.join(
            existing_manifests.hint("merge"), planned.columns, "semi"
        )
    else:
        planned = places.groupBy("shard").agg(count("*").alias("num_files"))
    verified_bytes = F.sum(col("record_length") + FRAMING_BYTES).alias("size")
    totals = verified_records.groupBy("shard", "file_bytes").agg(
        count("*").alias("num_files"), verified_bytes
    )
    fully_verified = totals.where("size = file_bytes")
    return planned.join(fully_verified, ["shard", "num_files"], "semi").select("shard")


def _require_no_stale_shards(existing_files: FileTree, places: DataFrame) -> None:
    """Raise if an earlier, larger run left shards that could be mistaken for part of this series.

    Uses a union and group-by, because a join would re-evaluate the plan for each pass of the listing.
    """
    series = regexp_replace("shard", r"[0-9]{5}(?=(\.tfrecord)?\z)", "*").alias(
        "series"
    )
    is_planned = bool_or("is_planned").alias("is_planned")
    stale_row = (
        existing_files.rows.selectExpr("rel_path AS shard", "false AS is_planned")
        .union(places.selectExpr("shard", "true AS is_planned"))
        .groupBy("shard")
        .agg(is_planned)
        .groupBy(series)
        .agg(is_planned, expr("min(shard) FILTER (WHERE NOT is_planned) AS example"))
        .where("is_planned AND example IS NOT NULL")
        .first()
    )
    if stale_row:
        raise FileExistsError(
            f"the output holds {stale_row.example!r} from a different run, whose records would be "
            "mixed with the new ones; choose another output folder or prefix"
        )
