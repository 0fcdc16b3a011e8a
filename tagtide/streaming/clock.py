"""Watermarks that support event times at or before the Unix epoch.

Spark's watermark starts at the epoch, so a row timestamped at or before it would immediately count as late. Event
times are therefore shifted forward far enough to put even the year 1 after the epoch.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions.times import add_duration

_EVENT_TIME_SHIFT = timedelta(days=366 * 1970)


def with_shifted_event_time(
    df: DataFrame, time_col: str, shifted_col: str, watermark: str | None
) -> DataFrame:
    """Add ``time_col``, shifted forward, as ``shifted_col``, and apply the ``watermark`` delay to it if given."""
    shifted_df = df.withColumn(shifted_col, add_duration(time_col, _EVENT_TIME_SHIFT))
    return shifted_df.withWatermark(shifted_col, watermark) if watermark else shifted_df


def get_last_watermark(query: StreamingQuery) -> Column:
    """Return the watermark of the query's last micro-batch, converted back to unshifted event time."""
    progress = query.lastProgress
    watermark = progress.eventTime.get("watermark") if progress else None
    return add_duration(
        lit(watermark or "1970-01-01T00:00:00Z").cast("timestamp"), -_EVENT_TIME_SHIFT
    )


def fail_on_late_rows(query: StreamingQuery) -> None:
    """Raise if a recent micro-batch dropped rows older than its watermark."""
    operators = (
        operator
        for progress in query.recentProgress
        for operator in progress.stateOperators
    )
    if num_dropped := sum(operator.numRowsDroppedByWatermark for operator in operators):
        raise RuntimeError(
            f"{num_dropped} rows came too late for the watermark, so the result is incomplete"
        )
