"""Input quality, throughput and state store metrics for streaming queries."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    count_if,
    explode,
    from_json,
    lit,
    nullif,
    percentile,
    timestamp_seconds,
    try_divide,
)
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions.columns import alias_columns
from tagtide.sinks.tables import KeyedTable

# The subset of StreamingQueryProgress fields that is stored.
_PROGRESS_SCHEMA = """
    id string, batchId bigint, timestamp timestamp, numInputRows bigint,
    durationMs struct<triggerExecution bigint, queryPlanning bigint, addBatch bigint>,
    eventTime struct<watermark timestamp>,
    stateOperators array<struct<
        numRowsTotal bigint, numRowsUpdated bigint, numRowsRemoved bigint,
        numRowsDroppedByWatermark bigint, memoryUsedBytes bigint>>,
    observedMetrics struct<input struct<malformed_rows bigint, no_time_rows bigint>>
"""


def build_input_quality_metrics() -> list[Column]:
    """Build aggregates that count decoded posts: total, malformed, and well-formed but missing an event time."""
    return alias_columns(
        input_rows=count("*"),
        malformed_rows=count_if(col("post").isNull()),
        no_time_rows=count_if(col("post").isNotNull() & col("event_time").isNull()),
    )


def with_input_metrics(posts_df: DataFrame) -> DataFrame:
    """Add :func:`build_input_quality_metrics` for decoded posts to each progress report, without an extra pass."""
    return posts_df.observe("input", *build_input_quality_metrics())


def flag_slowdowns(
    progress_df: DataFrame, factor: float = 2, lookback_batches: int = 10
) -> DataFrame:
    """Add a ``slowed_down`` flag to the rows of a progress log.

    A micro-batch is flagged if it took more than ``factor`` times the median of the preceding ``lookback_batches``,
    both in total and per row. Requiring both avoids false alerts on large or nearly empty batches.
    """
    lookback_window = (
        Window.partitionBy("query_id")
        .orderBy("batch_id")
        .rowsBetween(-lookback_batches, -1)
    )
    median_ms = percentile("batch_ms", 0.5).over(lookback_window)
    median_rate = percentile("rows_per_second", 0.5).over(lookback_window)
    is_high_latency = col("batch_ms") > median_ms * factor
    is_low_throughput = col("rows_per_second") < median_rate / factor
    return progress_df.withColumn(
        "slowed_down", coalesce(is_high_latency & is_low_throughput, lit(False))
    )


class ProgressLog:
    """A table with one row per completed micro-batch of a streaming query."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = KeyedTable(
            spark, path, self._as_rows([]).schema, ["query_id", "batch_id"]
        )
        self._unsaved: list[str] = []
        self._last_noted: dict[str, int] = {}

    def note(self, query: StreamingQuery) -> None:
        """Buffer reports for batches completed since the last call. Spark retains only the latest 100."""
        for progress in query.recentProgress:
            if (
                "addBatch" in progress.durationMs
                and progress.batchId > self._last_noted.get(query.id, -1)
            ):
                self._last_noted[query.id] = progress.batchId
                self._unsaved.append(progress.json)

    def save(self) -> None:
        """Upsert the buffered progress reports into the table."""
        if self._unsaved:
            self._table.upsert(self._as_rows(self._unsaved))
            self._unsaved = []

    def read(self) -> DataFrame:
        """Read the saved metrics. ``late_state_rows`` counts late rows at stateful operators, not input messages."""
        return self._table.read()

    def _as_rows(self, reports: list[str]) -> DataFrame:
        def sum_state_metric(field: str) -> Column:
            return aggregate(
                f"stateOperators.{field}", lit(0).cast("bigint"), lambda acc, x: acc + x
            )

        json_df = self._spark.range(1, numPartitions=1).select(
            explode(lit(reports).cast("array<string>"))
        )
        progress_df = json_df.select(
            from_json("col", _PROGRESS_SCHEMA).alias("report")
        ).select("report.*")
        return progress_df.select(
            *alias_columns(
                query_id="id",
                batch_id="batchId",
                started_at="timestamp",
                input_rows="numInputRows",
                malformed_rows="observedMetrics.input.malformed_rows",
                no_time_rows="observedMetrics.input.no_time_rows",
                rows_per_second=try_divide(
                    col("numInputRows") * 1000, "durationMs.triggerExecution"
                ),
                batch_ms="durationMs.triggerExecution",
                planning_ms="durationMs.queryPlanning",
                processing_ms="durationMs.addBatch",
                watermark=nullif("eventTime.watermark", timestamp_seconds(lit(0))),
                state_rows=sum_state_metric("numRowsTotal"),
                updated_state_rows=sum_state_metric("numRowsUpdated"),
                removed_state_rows=sum_state_metric("numRowsRemoved"),
                late_state_rows=sum_state_metric("numRowsDroppedByWatermark"),
                state_bytes=sum_state_metric("memoryUsedBytes"),
            )
        )
