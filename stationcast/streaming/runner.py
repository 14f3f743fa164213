"""Helper for starting streaming queries with a ``foreachBatch`` sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stationcast.runtime import get_local_defaults, temporary_defaults
from stationcast.store.root import Store

# State that never expires must be stored on disk. Changelog checkpointing uploads only each batch's changes.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_stream(
    store: Store,
    name: str,
    df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with the new and updated rows of each micro-batch, resuming from the last checkpoint.

    If ``every`` is a trigger interval such as ``"10 minutes"``, the query runs until stopped. Otherwise it processes
    all available data and terminates. Explicit session settings take precedence over the defaults.
    """
    writer = df.writeStream.outputMode("update").option(
        "checkpointLocation", store.checkpoint_path(name)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with temporary_defaults(
        df.sparkSession, ROCKSDB_STATE_STORE_CONF | get_local_defaults(df.sparkSession)
    ):
        return writer.foreachBatch(lambda batch, _: process_batch(batch)).start()
