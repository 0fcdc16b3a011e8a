"""Replay a stored table as a stream in chronological order.

The file source batches by file, so a job with a watermark would otherwise receive stored rows out of order.
A replay stages the rows once, partitioned into time slices, and then moves one slice at a time into the stream's
input directory. Each slice may contain any number of files and becomes exactly one micro-batch.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tagtide import files
from tagtide.functions.times import DAY, period_number
from tagtide.streaming.runner import StreamOptions
from tagtide.workspace import make_scratch_path

# A time-sorted table produces few files per slice. Small row groups let tasks read those files in parallel.
_ROW_GROUP_BYTES = 4 * 2**20


def daily_slices(time_col: str) -> Column:
    """Assign one slice number per UTC date."""
    return period_number(time_col, DAY)


def even_slices(rows: DataFrame, time_col: str, num_slices: int) -> Column:
    """Bucket ``rows`` into ``num_slices`` (at least 2) time slices of similar size. Equal timestamps share a slice."""
    quantiles = [i / num_slices for i in range(1, num_slices)]
    (boundaries,) = rows.agg(
        percentile_approx(unix_micros(time_col), quantiles)
    ).first()

    def build_binary_search(low: int, high: int) -> Column:
        if low == high:
            return lit(low)
        mid = (low + high) // 2
        in_lower_half = col(time_col) <= timestamp_micros(lit(boundaries[mid]))
        return when(in_lower_half, build_binary_search(low, mid)).otherwise(
            build_binary_search(mid + 1, high)
        )

    return build_binary_search(0, len(boundaries or ()))


def with_replay_options(options: StreamOptions) -> StreamOptions:
    """Return stream options for :func:`run_replay`: one batch per delivery and no idle batches."""
    return replace(options, interval="0 seconds", idle_batches=False)


class Replay:
    """A table staged as numbered slices for delivery to the ``inbox`` directory."""

    def __init__(self, rows: DataFrame, slice_number: Column):
        self._rows = rows
        self._spark = rows.sparkSession
        scratch_dir = make_scratch_path(self._spark, "replay")
        self._waiting = f"{scratch_dir}/waiting"
        self.inbox = f"{scratch_dir}/inbox"
        writer = rows.withColumn("slice", slice_number).write.partitionBy("slice")
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(self._waiting)
        files.make_directory(self._spark, self.inbox)
        partition_names = files.names_descending(
            self._spark, f"{self._waiting}/slice=*"
        )
        self.slices = sorted(
            int(name.removeprefix("slice=")) for name in partition_names
        )

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that reads slices as they are delivered."""
        return self._spark.readStream.schema(self._rows.schema).parquet(
            self.inbox, recursiveFileLookup=True
        )

    def deliver(self, *slice_numbers: int) -> None:
        """Move the given slices into ``inbox``, skipping any that are empty or already delivered."""
        for slice_number in sorted(set(slice_numbers) & set(self.slices)):
            files.rename(
                self._spark,
                f"{self._waiting}/slice={slice_number}",
                f"{self.inbox}/slice={slice_number}",
            )
            self.slices.remove(slice_number)

    def deliver_end(self) -> None:
        """Trigger an empty batch so that the final watermark takes effect."""
        self._rows.limit(0).write.parquet(f"{self.inbox}/end")


def run_replay(
    query: StreamingQuery,
    *replays: Replay,
    flush: bool = False,
    after_batch: Callable[[StreamingQuery], None] = lambda query: None,
) -> None:
    """Deliver all slices in order to a running query, wait for each to be processed, and stop the query.

    If ``flush`` is set, run an extra batch to emit results finalized by the last watermark.
    """

    def await_batch() -> None:
        # The first call can return early because of a directory listing that started before the delivery.
        query.processAllAvailable()
        query.processAllAvailable()
        after_batch(query)

    try:
        for slice_number in sorted(
            {number for replay in replays for number in replay.slices}
        ):
            for replay in replays:
                replay.deliver(slice_number)
            await_batch()
        if flush:
            replays[0].deliver_end()
            await_batch()
    finally:
        query.stop()
