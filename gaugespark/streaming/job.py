"""Shared streaming job infrastructure: the file source, exactly-once batch writes, and replay of historical data."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod
from pyspark.sql.streaming import StreamingQuery

from gaugespark.functions import div
from gaugespark.scaling.tasks import small_tasks
from gaugespark.sources.folders import Folder, create_scratch_folder
from gaugespark.sources.schemas import SCHEMAS
from gaugespark.sources.stored import KeyedTable, StoredTable

# Without a watermark, state outgrows the heap, so use RocksDB unless the session configures its own state store.
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_CONFIG = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
# On a local file system, the default checkpoint file manager spawns several processes for every file it renames.
_LOCAL_CHECKPOINT_CONFIG = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}

# Replay assigns chunks of this many consecutive rows round-robin, so every delivery has both early and late rows.
_REPLAY_RUN = 128


def read_feed(
    spark: SparkSession, folder: str, table_name: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive anywhere under a folder, using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", "true"
    )
    # By default Spark would ignore a file whose timestamp is a week older than the newest.
    reader = reader.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(folder)


class StreamingJob(ABC):
    """Keeps ``<folder>/table`` up to date from an input stream, with offsets and state in ``<folder>/checkpoint``.

    Each write is labelled with its batch ID, so a micro-batch that Spark retries after a failure is not written twice.
    """

    #: The input table whose rows the stream carries.
    source = "samples"
    #: The upsert key columns. If empty, the table is append-only.
    key: tuple[str, ...] = ()
    #: The timestamp column used to partition the table by month, for jobs whose batches read the table.
    month_of: str | None = None
    #: Compact the newest folders once a read would need this many.
    compact_every = 16

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    @abstractmethod
    def changes(self, feed: DataFrame) -> DataFrame:
        """Build the streaming DataFrame that emits the new and updated rows of each micro-batch."""

    def store(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch, using ``label`` as its idempotency key."""
        self.table(batch_df.sparkSession).append(batch_df, label)

    def table(self, spark: SparkSession) -> StoredTable:
        """Return the output table bound to the given session, since Spark runs each stream in its own session."""
        path = f"{self.folder}/table"
        return (
            KeyedTable(spark, path, self.key, self.month_of)
            if self.key
            else StoredTable(spark, path, self.month_of)
        )

    def result(self) -> DataFrame:
        """Return the result as of the last committed micro-batch."""
        return self.table(self.spark).read()

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or keep running with trigger interval ``every``, such as ``"1 minute"``."""
        writer = (
            self.changes(feed)
            .writeStream.outputMode("update" if self.key else "append")
            .foreachBatch(self._store_once)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        state_store_config = (
            _ROCKSDB_CONFIG
            if self.spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None
            else {}
        )
        with _apply_default_config(
            self.spark,
            state_store_config
            | (
                _LOCAL_CHECKPOINT_CONFIG
                if Folder(self.spark, self.folder).is_local()
                else {}
            ),
        ):
            return writer.start()

    def replay(self, history_df: DataFrame, num_deliveries: int = 3) -> DataFrame:
        """Replay historical rows through a job that has not run before, and return its result.

        The rows arrive as files in several deliveries, out of event-time order. The stream stops after each
        delivery and is restarted from its checkpoint for the next.
        """
        scratch_dir = Folder(self.spark, create_scratch_folder(self.spark, "replay"))
        staging_dir = scratch_dir / "staged"
        input_dir = scratch_dir / "inbox"
        delivery_id = pmod(
            div(monotonically_increasing_id(), _REPLAY_RUN), lit(num_deliveries)
        )
        with small_tasks(history_df):
            history_df.withColumn("delivery", delivery_id).write.parquet(
                str(staging_dir), partitionBy="delivery"
            )
        partition_dirs = [staging_dir / name for name in staging_dir.find("delivery=*")]
        if not partition_dirs:
            history_df.write.parquet(str(staging_dir / "empty"))
        for index, partition_dir in enumerate(
            partition_dirs or [staging_dir / "empty"]
        ):
            partition_dir.publish_as(input_dir / f"delivery-{index}")
            self.start(
                read_feed(self.spark, str(input_dir), self.source)
            ).awaitTermination()
        return self.result()

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.table(batch_df.sparkSession)
        label = f"batch-{batch_id}"
        if table.has(label):
            # Spark commits a batch's state only when its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        self.store(batch_df, label)
        table.compact_newest(self.compact_every)


@contextmanager
def _apply_default_config(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are unset in the session; a stream started meanwhile keeps its own copy."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
