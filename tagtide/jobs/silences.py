"""Detect outages: intervals in which an entire topic received no messages.

Arrivals are grouped into time buckets (cells) as wide as the maximum allowed gap, so a silence can only occur
between buckets. Only each bucket's first and last arrival and any backlog arrivals are stored. This is enough for
exact results regardless of batch boundaries or batch order.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    lag,
    least,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions.columns import ColumnOrName, alias_columns
from tagtide.functions.times import elapsed_units, period_number, add_duration
from tagtide.operators.skew import skew_join
from tagtide.sinks.tables import KeyedTable
from tagtide.streaming.runner import StreamOptions, start_stream
from tagtide.workspace import cached

_SILENCE_SCHEMA = "silence_start timestamp, silence_end timestamp, silent_seconds bigint, backlog bigint"
_ARRIVAL_SCHEMA = "logged_at timestamp, messages bigint"


class SilenceDetector:
    """Maintains a table of a topic's silences and the size of the backlog that arrived right after each.

    The open interval since the last message is stored as a silence with a null end. A batch recomputes only the
    silences that end after it begins. For a batch in log order, that is just the open interval.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_gap: timedelta = timedelta(minutes=7),
        backlog_span: timedelta = timedelta(seconds=3),
    ):
        self._silences = KeyedTable(
            spark, f"{path}/silences", _SILENCE_SCHEMA, ["silence_end"]
        )
        self._arrivals = KeyedTable(
            spark,
            f"{path}/arrivals",
            _ARRIVAL_SCHEMA,
            ["logged_at"],
            additive=["messages"],
        )
        self._longest_pause = max_gap
        self._backlog_span = backlog_span

    def read(self) -> DataFrame:
        """Return one row per detected silence, excluding the time before the first message and after the last."""
        return self._silences.read().filter(isnotnull("silence_end"))

    def start(self, messages: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Start a streaming query that detects silences. Only arrival timestamps are read."""
        return start_stream(messages.select("logged_at"), self.write, options)

    def write(self, messages: DataFrame, batch_id: str) -> None:
        """Ingest one batch of arrival timestamps and update the silences table."""
        with cached(
            messages.select("logged_at", lit(1).alias("messages"))
        ) as new_arrivals:
            batch_start = _min_timestamp_literal(new_arrivals, "logged_at")
            if batch_start is None:
                return
            self._arrivals.upsert(self._condensed(new_arrivals), batch_id)

        end = col("silence_end")
        affected = self._silences.read().filter(
            end.isNull() | (end > add_duration(batch_start, -self._backlog_span))
        )
        affected_start = _min_timestamp_literal(affected, "silence_start")
        scan_start = (
            batch_start
            if affected_start is None
            else least(batch_start, affected_start)
        )
        with cached(
            self._arrivals.read().filter(col("logged_at") >= scan_start)
        ) as arrivals:
            detected = self._silences_among(arrivals)
            stale_keys = affected.select("silence_end").subtract(
                detected.select("silence_end")
            )
            self._silences.upsert(detected, batch_id, deletes=stale_keys)

    def _condensed(self, arrivals: DataFrame) -> DataFrame:
        """Reduce arrivals to the first and last of each bucket, plus any that may belong to a backlog."""
        buckets = self._cells(arrivals)
        boundary_columns = alias_columns(
            logged_at=explode(array("first_at", "last_at")), messages=lit(0)
        )
        return (
            self._backlogs(arrivals, buckets)
            .select("logged_at", "messages")
            .unionByName(buckets.select(*boundary_columns))
            .groupBy("logged_at")
            .agg(F.sum("messages").alias("messages"))
        )

    def _silences_among(self, arrivals: DataFrame) -> DataFrame:
        silence_columns = alias_columns(
            silence_start="previous_at",
            silence_end="first_at",
            silent_seconds=elapsed_units("previous_at", "first_at"),
        )
        return (
            self._backlogs(arrivals, self._cells(arrivals))
            .filter(col("previous_at").isNotNull())
            .groupBy(*silence_columns)
            .agg(F.sum("messages").alias("backlog"))
            .unionByName(
                arrivals.agg(F.max("logged_at").alias("silence_start")),
                allowMissingColumns=True,
            )
        )

    def _cell_of(self, timestamp: ColumnOrName) -> Column:
        return period_number(timestamp, self._longest_pause)

    def _cells(self, arrivals: DataFrame) -> DataFrame:
        """Return each bucket's first, last and preceding arrival. The time range bounds the number of buckets."""
        previous_at = lag("last_at").over(Window.orderBy("first_at"))
        return (
            arrivals.groupBy(self._cell_of("logged_at"))
            .agg(
                *alias_columns(first_at=F.min("logged_at"), last_at=F.max("logged_at"))
            )
            .select("first_at", "last_at", previous_at.alias("previous_at"))
        )

    def _backlogs(self, arrivals: DataFrame, buckets: DataFrame) -> DataFrame:
        """Return the arrivals right after a silence or at the start of the data.

        The latter are included because an out-of-order message may later reveal a silence before them.
        """
        is_first = col("previous_at").isNull()
        follows_silence = col("first_at") > add_duration(
            "previous_at", self._longest_pause
        )
        backlog_end = add_duration("first_at", self._backlog_span)
        bucket_ids = sequence(self._cell_of("first_at"), self._cell_of(backlog_end))
        backlog_buckets = buckets.filter(is_first | follows_silence).withColumn(
            "cell", explode(bucket_ids)
        )

        bucketed_arrivals = arrivals.withColumn("cell", self._cell_of("logged_at"))
        in_backlog = (col("logged_at") >= col("first_at")) & (
            col("logged_at") < backlog_end
        )
        return skew_join(bucketed_arrivals, backlog_buckets, ["cell"]).filter(
            in_backlog
        )


def _min_timestamp_literal(df: DataFrame, timestamp_column: str) -> Column | None:
    """Return the minimum timestamp as a literal, so scans can skip row groups, or None if there is no timestamp."""
    (epoch_micros,) = df.agg(unix_micros(F.min(timestamp_column))).first()
    return None if epoch_micros is None else timestamp_micros(lit(epoch_micros))
