"""Streaming deduplication, with one state row per key."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from tagtide.streaming.clock import with_shifted_event_time


def deduplicate(rows: DataFrame, keys: Sequence[str], thin: bool = True) -> DataFrame:
    """Keep one complete row per key. A stream retains every key in its checkpointed state indefinitely.

    ``thin`` enables map-side deduplication, which mitigates hot keys without changing which keys are emitted.
    Disable it to avoid starting Python workers when a single task can handle a whole micro-batch.
    """
    return (drop_local_duplicates(rows, keys) if thin else rows).dropDuplicates(
        list(keys)
    )


def deduplicate_recent(
    rows: DataFrame, keys: Sequence[str], time: str, watermark: str
) -> DataFrame:
    """Keep one row per key and ``time``. A stream evicts state older than the watermark and drops late rows."""
    return deduplicate(
        with_shifted_event_time(rows, time, "_clock", watermark), [*keys, "_clock"]
    ).drop("_clock")


def deduplicate_within(
    rows: DataFrame, keys: Sequence[str], time: str, delay: str
) -> DataFrame:
    """Drop streaming rows whose key was already emitted within ``delay`` of their ``time``, then evict the key.

    Duplicates further apart may be emitted again. If ``time`` is the arrival time, no row is ever late.
    """
    watermarked_df = with_shifted_event_time(rows, time, "_clock", delay)
    return (
        drop_local_duplicates(watermarked_df, keys)
        .dropDuplicatesWithinWatermark(list(keys))
        .drop("_clock")
    )


def drop_local_duplicates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key within each Arrow record batch, without state or a shuffle.

    Spark deduplicates batch DataFrames map-side first, but shuffles all of a key's streaming duplicates to one
    task. Keys must be scalars or structs of scalars.
    """
    if not rows.isStreaming:
        return rows
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_table = pa.table(batch.select(keys)).flatten()
            indexed_keys = key_table.append_column("_row", pa.arange(0, len(batch)))
            first_rows = indexed_keys.group_by(
                key_table.column_names, use_threads=False
            ).aggregate([("_row", "min")])
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return rows.mapInArrow(deduplicate_batches, rows.schema)
