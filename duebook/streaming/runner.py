"""Helpers for starting streaming queries, with checkpoints stored alongside their output tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from duebook.session import session_settings

# Defaults that the session can override. State outgrows the heap, so use RocksDB with changelog checkpointing.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamingTable:
    """A running streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def caught_up(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.read()


def get_state_folder(folder: str, table_name: str) -> str:
    """Return the folder for the checkpoint and other recovery state of the query that writes ``table_name``."""
    return f"{folder}/_streams/{table_name}"


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    table_name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. Without a ``trigger_interval``, it processes all available data and stops."""
    spark = stream.sparkSession
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    missing_conf = {
        key: value
        for key, value in _STATE_STORE_CONF.items()
        if spark.conf.get(key, None) is None
    }
    # A query copies the session config when it starts, so these settings are only needed during this call.
    with session_settings(spark, missing_conf):
        return writer.option(
            "checkpointLocation", f"{get_state_folder(folder, table_name)}/checkpoint"
        ).start()
