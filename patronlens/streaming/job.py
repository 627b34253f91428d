"""Shared logic for starting and resuming streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Deduplication state outgrows the heap, so use the RocksDB state store.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query that stores its output tables and checkpoint in ``folder``.

    Attributes:
        result: Reads the persisted output for all data processed so far.
    """

    spark: SparkSession
    writer: DataStreamWriter
    folder: str
    result: Callable[[], DataFrame]

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with a ``trigger_interval`` such as ``"1 minute"``, or else ``availableNow``.

        The number of state partitions is fixed by ``spark.sql.shuffle.partitions`` on the first
        start, for the lifetime of the checkpoint. ``STATE_STORE_SETTINGS`` supplies defaults for
        keys that the session has not set. A query copies its configuration on start, so the
        session configuration is restored afterwards.
        """
        conf = self.spark.conf
        unset_keys = [
            key for key in STATE_STORE_SETTINGS if conf.get(key, None) is None
        ]
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.writer.trigger(**trigger)
        try:
            for key in unset_keys:
                conf.set(key, STATE_STORE_SETTINGS[key])
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")
        finally:
            for key in unset_keys:
                conf.unset(key)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()
