"""Base class for streaming jobs, with checkpointing and idempotent micro-batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shardwright.scratch import materialize, scratch_scope
from shardwright.session import session_defaults, task_count
from shardwright.storage import Folder, Location
from shardwright.tasks import ship_package

# The state store holds a key for every file ever seen, so keep it on disk instead of the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # RocksDB would otherwise preallocate megabytes per partition on every start, even if empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Counting keys for progress metrics costs a lookup per write, and again on each restart.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingJob(ABC):
    """A streaming job that stores its checkpoint and tables in the ``state`` folder.

    Restarting with the same ``state`` resumes from the checkpoint. Spark replays any in-flight
    micro-batch, and every job handles replays idempotently, so no data is lost or duplicated.
    """

    output_mode = "append"
    is_stateful = True

    def __init__(self, spark: SparkSession, state: Location):
        self.spark = spark
        self.state = Folder(state)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Process all available data and stop, or trigger at an ``interval`` like ``1 minute``."""
        ship_package(self.spark)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (self.state / "progress").uri)
            .trigger(**trigger)
            .foreachBatch(self._run_batch)
        )
        defaults = _ROCKSDB_STATE_SETTINGS | {
            "spark.sql.shuffle.partitions": str(task_count(self.spark))
        }
        with session_defaults(self.spark, defaults):
            return writer.start()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating a stateful batch updates the state store, so materialize it once, in full.
        with scratch_scope():
            self.handle(
                materialize(batch_df, self.spark) if self.is_stateful else batch_df,
                batch_id,
            )

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of prepared rows. Must be idempotent."""

    @abstractmethod
    def results(self) -> DataFrame:
        """Return the results as of the last completed batch. Safe to call while the job runs."""
