"""Shared support for streaming jobs: checkpointing, a disk-backed state store and idempotent writes.

No job sets a watermark. Data can arrive weeks late and must still be counted, so state is never evicted.
State is stored in RocksDB rather than on the heap. Stateful operators use either partial aggregation before the
shuffle or salting to handle skew, so a lead or source with a third of all events doesn't overload one task.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadfunnel.sources.folders import Folder
from leadfunnel.sources.versioned import VersionedTable

_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_NUM_SALTS = 4096


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under `output`."""

    def __init__(self, output: Folder):
        self.output = output

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Return a streaming DataFrame of the rows that each micro-batch inserts or updates."""

    @abstractmethod
    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch as table version `batch_id`. Spark may replay the last batch after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last committed micro-batch. Safe to read while the query is running."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger `interval` such as "1 minute", or with `availableNow` if none is given."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _apply_state_defaults(stream_df.sparkSession):
            return (
                self.changes(stream_df)
                .writeStream.outputMode("update")
                .foreachBatch(self.commit)
                .option("checkpointLocation", self.output.path("_checkpoint"))
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        query = self.start(stream_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def compact(self) -> None:
        """Compact the job's tables as needed. Call this periodically; it is safe while the query is running."""
        for table in vars(self).values():
            if isinstance(table, VersionedTable):
                table.compact()


def deduplicate_stream(events_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Emit each key once, in the first micro-batch that contains it, without using a watermark.

    Deduplication runs in two stages: first by key and salt, which spreads a hot key's events across all tasks, and
    then by key alone, where a task receives at most one row per key and salt.
    """
    salted_df = events_df.select(
        *key, F.pmod(F.xxhash64("event_id"), F.lit(_NUM_SALTS)).alias("salt")
    )
    return salted_df.dropDuplicates().dropDuplicates(list(key)).drop("salt")


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, so that a query can copy them at startup."""
    unset_keys = [
        name for name in _STATE_DEFAULTS if spark.conf.get(name, None) is None
    ]
    for name in unset_keys:
        spark.conf.set(name, _STATE_DEFAULTS[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
