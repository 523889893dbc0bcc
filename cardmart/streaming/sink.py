"""An exactly-once sink that publishes each micro-batch to a store."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardmart.errors import LoadError
from cardmart.session import (
    SHUFFLE_PARTITIONS,
    configured,
    is_local_mode,
    get_shuffle_partitions,
    get_unset_defaults,
)
from cardmart.sources.scratch import scratch_scope
from cardmart.sources.store import Draft, Store

PROGRESS = "_progress"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
SPLIT_SIZE = "spark.sql.files.maxPartitionBytes"

# Limit task size: both scan tasks and stateful tasks aggregate their share of a batch in memory.
BYTES_PER_SPLIT = 8 << 20
ROWS_PER_STATE_PARTITION = 1_000_000

# State is never evicted, so keep it on disk in RocksDB instead of on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Each state partition keeps a write buffer in memory, even between tasks.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
}


@dataclass(frozen=True)
class Stream:
    """A streaming DataFrame (``rows``) and a callback to ``write`` each batch to a ``store``.

    The checkpoint is saved inside the store, and each store version records its batch ID, so a
    batch that Spark replays after a restart is detected and not published again.

    State uses the session's shuffle partition count; set ``state_partitions`` for small state.
    ``sweep`` runs after each catch-up to backfill any input that the source missed.
    """

    rows: DataFrame
    store: Store
    write: Callable[[DataFrame], Iterable[Draft]]
    output_mode: str = "append"
    state_partitions: int | None = None
    sweep: Callable[[], None] | None = None
    expected_rows: int = 0

    def sized_for(self, expected_rows: int) -> "Stream":
        """Return a copy with bounded task sizes, for state that grows with ``expected_rows``.

        Spark fixes the state partition count on the first start, and a resumed stream keeps it.
        """
        return replace(self, expected_rows=expected_rows)

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume in the background, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store.root}/{PROGRESS}")
            .foreachBatch(self._publish)
        )
        spark = self.rows.sparkSession
        settings = get_unset_defaults(spark, STATE_SETTINGS)
        # The core count is fixed only in local mode. A cluster can add or remove executors.
        if is_local_mode(spark):
            settings |= get_unset_defaults(
                spark, {SHUFFLE_PARTITIONS: spark.sparkContext.defaultParallelism}
            )
        if self.state_partitions:
            settings[SHUFFLE_PARTITIONS] = self.state_partitions
        elif self.expected_rows:
            default_partitions = settings.get(
                SHUFFLE_PARTITIONS, get_shuffle_partitions(spark)
            )
            required_partitions = ceil(self.expected_rows / ROWS_PER_STATE_PARTITION)
            settings[SHUFFLE_PARTITIONS] = max(default_partitions, required_partitions)
        # A streaming query copies the session configuration when it starts.
        with configured(spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> Store:
        """Process all available input, then stop."""
        spark = self.rows.sparkSession
        # Cap listing parallelism, or Spark would launch one listing task per backlog file.
        defaults = {LISTING_TASKS: spark.sparkContext.defaultParallelism}
        if self.expected_rows:
            defaults[SPLIT_SIZE] = BYTES_PER_SPLIT
        with configured(spark, get_unset_defaults(spark, defaults)):
            self.start(availableNow=True).awaitTermination()
        if self.sweep:
            self.sweep()
        return self.store

    def _publish(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id < self.store.last_batch:
            raise LoadError(
                f"The saved progress in {self.store.root} is older than its tables"
            )
        if batch_id == self.store.last_batch:
            # Evaluate the replayed batch anyway: Spark commits state only for computed batches.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(self.store.spark):
            self.store.publish(*self.write(batch), batch=batch_id)
