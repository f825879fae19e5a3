"""Base class and helpers for streaming jobs: file ingestion, checkpointing, deduplication and counting.

No job sets a watermark. Rows can arrive days late and old questions can appear at any time, and none
may be dropped, so state is retained indefinitely and stored in RocksDB rather than on the heap.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from askmill.schema import TABLE_SCHEMAS
from askmill.session import limit_listing_parallelism, setting
from askmill.sources import storage
from askmill.sources.versioned import VersionedTable

FILES_PER_BATCH = 10_000
# By default a file source skips files that are a week older than the newest one it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class StreamJob(ABC):
    """Base class for streaming jobs that keep their tables and checkpoint under ``folder``.

    Each micro-batch reads the preceding table versions and commits with its batch ID as the new version.
    Replaying a batch after a restart is therefore idempotent: only the missing commits are applied.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
    ):
        self.spark = spark
        self.folder = folder
        self.files_per_batch = files_per_batch

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``update``."""

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the latest micro-batch."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Trigger every ``interval`` if set; otherwise process available files and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with (
            setting(self.spark, f"{_STATE_STORE}.providerClass", _ROCKSDB),
            setting(
                self.spark,
                f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled",
                "true",
            ),
            setting(
                self.spark, f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows", "false"
            ),
        ):
            writer = (
                self.stream()
                .writeStream.outputMode(self.output_mode)
                .foreachBatch(self._handle)
            )
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", f"{self.folder}/progress")
                .start()
            )

    def run(self, interval: str | None = None) -> None:
        """Like ``start``, but block until the query terminates."""
        with limit_listing_parallelism(self.spark):
            self.start(interval).awaitTermination()

    def catch_up(self) -> DataFrame:
        """Process all available files and return the result."""
        self.run()
        return self.result()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # Staging the batch evaluates every partition once, which commits the state store even on a replay.
        # It also gives the optimizer accurate size statistics, so a small batch is joined without shuffling the tables.
        with storage.staging_folder(self.spark, self.folder) as staging_path:
            batch_df.write.parquet(f"{staging_path}/batch")
            staged_df = self.spark.read.schema(batch_df.schema).parquet(
                storage.escape_glob(f"{staging_path}/batch")
            )
            if not staged_df.isEmpty():
                self.update(staged_df, batch_id)

    def _landed(self, folder: str, table_name: str) -> DataFrame:
        """Stream Parquet files recursively from ``folder`` using the table's declared schema."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[table_name])
        options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "recursiveFileLookup": True,
            **NO_FILE_AGE_LIMIT_OPTIONS,
        }
        return reader.options(**options).parquet(folder)

    def _table(
        self, name: str, schema: str, keys: Sequence[str] = (), order: str | None = None
    ) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema, keys, order)


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first appears. Requires update output mode.

    This implements ``dropDuplicates`` as an aggregation, so duplicates are combined before the shuffle and
    a hot key does not overload a single task. ``current_timestamp`` evaluates to the batch timestamp.
    """
    value_aggs = [
        F.first(name).alias(name) for name in stream_df.columns if name not in keys
    ]
    is_new = F.min("_batch_time") == F.max("_batch_time")
    agg_df = (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(is_new.alias("_is_new"), *value_aggs)
    )
    return agg_df.filter("_is_new").select(stream_df.columns)


def increment_counts(
    table: VersionedTable, increments_df: DataFrame, batch_id: int
) -> None:
    """Add a batch's increments to the stored counts by key and upsert the totals."""
    sum_aggs = [
        F.sum(name).alias(name)
        for name in increments_df.columns
        if name not in table.keys
    ]
    existing_df = table.lookup(increments_df, before=batch_id)
    table.add(
        existing_df.unionByName(increments_df).groupBy(*table.keys).agg(*sum_aggs),
        batch_id,
    )
