"""A Parquet table updated in numbered batches, each applied at most once."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from shardwright.operators.joins import lookup_join
from shardwright.scratch import read_parquet
from shardwright.storage import Folder, Location, publishing

# A keyed table is compacted into a full snapshot after this many batches to keep reads cheap.
BATCHES_PER_SNAPSHOT = 32


class _Commit(NamedTuple):
    batch_id: int
    is_snapshot: bool
    name: str


class BatchTable:
    """Durable results of an incremental job. With a ``key``, each batch is applied as an upsert.

    Each batch attempt writes to its own folder and then writes a commit marker. Readers load only
    committed folders, so they never see a partial batch, and replaying a batch is a no-op.
    Concurrent writers are not supported.

    Markers are nested in folders by batch ID prefix, a thousand per folder, so finding the latest
    commit takes a few small listings regardless of the length of the table's history.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        schema: str,
        key: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = Folder(location)
        self._markers = self._folder / "committed"
        self._schema = StructType.fromDDL(f"{schema}, batch_id bigint")
        self._key = list(key)

    def _newest_first(self, parent: str = "") -> Iterator[_Commit]:
        entries = (
            self._markers.entries(parent, 0) if parent or self._markers.exists() else []
        )
        for is_folder, path in sorted(
            ((e.is_folder, e.rel_path) for e in entries), reverse=True
        ):
            if is_folder:
                yield from self._newest_first(path)
            else:
                batch_id, kind, _ = (name := path.rpartition("/")[2]).split("-")
                yield _Commit(int(batch_id), kind == "snapshot", name)

    def _commits(self, before: int | None = None) -> Iterator[_Commit]:
        """Yield commits from newest to oldest, up to and including the most recent snapshot."""
        for commit in self._newest_first():
            if before is None or commit.batch_id < before:
                yield commit
                if commit.is_snapshot:
                    return

    def next_batch_id(self) -> int:
        return next((commit.batch_id + 1 for commit in self._commits()), 0)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, each with the ``batch_id`` that wrote it.

        ``before`` reads the table as it was just before that batch. ``matching`` restricts the
        result to the keys in that DataFrame.
        """
        folders = [self._folder / commit.name for commit in self._commits(before)]
        if not folders:
            null_cols = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            ]
            return self._spark.range(1).select(null_cols).limit(0)
        df = read_parquet(self._spark, self._schema, *folders)
        if matching is not None:
            df = lookup_join(
                df, matching.select(self._key).distinct(), self._key, "semi"
            )
        if not self._key or len(folders) == 1:
            return df
        value_cols = [name for name in self._schema.names if name not in self._key]
        latest = df.groupBy(self._key).agg(
            max_by(struct(*value_cols), "batch_id").alias("row")
        )
        return latest.select(*self._key, "row.*").select(self._schema.names)

    def apply(self, batch_id: int, rows: DataFrame) -> bool:
        """Append or upsert rows as batch ``batch_id``. Returns False if it was already applied.

        Columns are matched by name: extra columns are dropped, and missing ones are null.
        """
        if batch_id < self.next_batch_id():
            return False
        rows = rows.withColumn("batch_id", lit(batch_id)).to(self._schema)
        name = self._write(batch_id, "changes", rows)
        if self._key and len(list(self._commits())) >= BATCHES_PER_SNAPSHOT:
            changes = read_parquet(self._spark, self._schema, self._folder / name)
            snapshot = self.read().join(changes, self._key, "anti").unionByName(changes)
            name = self._write(batch_id, "snapshot", snapshot)
        with publishing(self._markers) as publisher:
            publisher.put(f"{name[:3]}/{name[3:6]}/{name[6:9]}/{name}", b"")
        return True

    def _write(self, batch_id: int, kind: str, rows: DataFrame) -> str:
        name = f"{batch_id:012d}-{kind}-{uuid.uuid4().hex}"
        rows.write.parquet((self._folder / name).uri)
        return name
