"""Start streaming queries and configure their trigger, checkpoint, state store and batch writer."""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tagtide import files
from tagtide.session import temporary_settings
from tagtide.workspace import cached

LIVE_TRIGGER_INTERVAL = "3 seconds"

# Receives a micro-batch's DataFrame and name. A batch retried after a failure keeps the same name.
BatchWriter = Callable[[DataFrame, str], None]

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# Applied unless the session sets a state store provider: keep state on executor disks rather than on the heap,
# checkpoint only each batch's changelog, and use one store per partition for joins instead of four.
_STATE_DEFAULTS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# On a mounted disk, Spark's default checkpoint file manager spawns several shell commands for every file rename.
_MOUNTED_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming query.

    ``checkpoint``        checkpoint directory for progress and state. Reusing it resumes the query.
    ``interval``          trigger interval. None processes all available data and then stops.
    ``state_partitions``  number of state store partitions. Cannot be changed after the first run.
    ``idle_batches``      whether to run a no-data micro-batch when the watermark advances.
    ``count_state``       whether progress reports include the state row count, which costs a read per write.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None
    idle_batches: bool = True
    count_state: bool = False


def start_stream(
    rows: DataFrame, write: BatchWriter, options: StreamOptions, mode: str = "append"
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``write``.

    A batch contains finalized rows in ``append`` mode, changed rows in ``update`` mode, and the full result in
    ``complete`` mode. Only complete mode ignores the watermark.
    """
    spark_context = rows.sparkSession.sparkContext

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with every new checkpoint, but the query ID changes too, so the name stays unique.
        write(
            batch_df,
            f"{spark_context.getLocalProperty('sql.streaming.queryId')}-{batch_id}",
        )

    return _start_query(
        rows.sparkSession,
        rows.writeStream.outputMode(mode).foreachBatch(write_batch),
        options,
    )


def start_sink(
    rows: DataFrame,
    sink_format: str,
    options: StreamOptions,
    mode: str = "append",
    partition_by: Sequence[str] = (),
    **sink_options,
) -> StreamingQuery:
    """Start a streaming query that writes to a Spark sink format, such as ``parquet``, ``console`` or ``memory``."""
    writer = (
        rows.writeStream.outputMode(mode).format(sink_format).options(**sink_options)
    )
    return _start_query(
        rows.sparkSession,
        writer.partitionBy(*partition_by) if partition_by else writer,
        options,
    )


def parse_batch_number(batch_name: str) -> int:
    """Extract the zero-based batch ID from a batch name."""
    return int(batch_name.rpartition("-")[2])


def fan_out(*writers: BatchWriter) -> BatchWriter:
    """Return a writer that caches each micro-batch and passes it to all ``writers``."""

    def write(rows: DataFrame, batch_name: str) -> None:
        with cached(rows):
            for writer in writers:
                writer(rows, batch_name)

    return write


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, options: StreamOptions
) -> StreamingQuery:
    defaults = (
        _STATE_DEFAULTS
        if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None
        else {}
    )
    if files.is_mounted(spark, options.checkpoint):
        defaults = defaults | _MOUNTED_DISK_DEFAULTS
    settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    if not options.idle_batches:
        settings["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
    if not options.count_state:
        settings["spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"] = (
            "false"
        )

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    # A query copies the session config on start, so the original settings can be restored immediately.
    with _QUERY_START_LOCK, temporary_settings(spark, settings):
        return (
            writer.option("checkpointLocation", options.checkpoint)
            .trigger(**trigger)
            .start()
        )
