"""Exactly-once streaming sinks.

Each stream stores its checkpoint inside its output folder to keep the two in sync. Without an
``interval``, it processes the available data and stops, resuming from the checkpoint on restart.
Folders that contain any other output are rejected.
"""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pledgecast.sources import folders
from pledgecast.sources.stored_tables import IncrementalTable

CHECKPOINT_FOLDER = "_checkpoint"

_FILE_SINK_LOG = "_spark_metadata"

# Rows can be redelivered at any time, so deduplication state never expires. RocksDB stores it on
# disk instead of on the heap, and changelog checkpointing uploads only each batch's changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_start_lock = threading.Lock()


def append_rows(
    df: DataFrame, folder: str, purpose: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet folder. The sink's log hides uncommitted files from readers."""
    spark = df.sparkSession
    _reserve_sink_folder(
        spark, folder, purpose, folders.exists(spark, f"{folder}/{_FILE_SINK_LOG}")
    )
    writer = df.writeStream.format("parquet").option("path", folder)
    return _start_query(spark, writer, folder, interval)


def apply_batches(
    updates_df: DataFrame,
    table: IncrementalTable,
    interval: str | None = None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Write each micro-batch to ``table`` idempotently, using its batch ID.

    Use ``transform`` for steps that need the whole micro-batch.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.apply(transform(batch_df) if transform else batch_df, batch_id):
            # Already committed before a restart. Still run the batch to update the state store.
            batch_df.write.format("noop").mode("append").save()

    spark = updates_df.sparkSession
    _reserve_sink_folder(
        spark, table.folder, table.purpose, table.version(spark).n_commits > 0
    )
    writer = updates_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return _start_query(spark, writer, table.folder, interval)


def _reserve_sink_folder(
    spark: SparkSession, folder: str, purpose: str, has_batches: bool
) -> None:
    """Reserve the sink folder; raise if it has committed batches but no checkpoint.

    Batch IDs would restart at 0, so new batches would be skipped as already committed.
    """
    folders.reserve_folder(spark, folder, purpose)
    if has_batches and not folders.exists(spark, f"{folder}/{CHECKPOINT_FOLDER}"):
        raise FileExistsError(
            f"{folder} holds the batches of a stream whose checkpoint is gone"
        )


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _start_lock, _state_defaults(spark):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{folder}/{CHECKPOINT_FOLDER}"
        )


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them at startup."""
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, _STATE_DEFAULTS[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
