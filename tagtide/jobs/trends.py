"""Streaming consumers that track the most frequent hashtags."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions.text import text_tags
from tagtide.functions.times import HOUR, period_start
from tagtide.operators.decoding import decode_posts, decode_timed_posts
from tagtide.operators.ranking import top_per_group
from tagtide.sinks.tables import KeyedTable, Table
from tagtide.streaming.runner import StreamOptions, start_stream
from tagtide.workspace import cached


class Leaderboard:
    """Maintains the top tags per hour, refreshing only the hours affected by each batch."""

    def __init__(self, spark: SparkSession, path: str, size: int = 10):
        schema = "hour_start timestamp, rank_no int, tag string, count bigint"
        self.table = KeyedTable(
            spark, path, schema, ["hour_start", "rank_no"], max_commits=20
        )
        self._size = size

    def start(self, messages: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Start a streaming query over JSON messages. Late messages count toward their event-time hour."""
        counts = (
            decode_timed_posts(messages, "text")
            .dropna(subset=["event_time"])
            .select("event_time", explode(text_tags("post.text")).alias("tag"))
            .groupBy(period_start("event_time", HOUR).alias("hour_start"), "tag")
            .count()
        )
        return start_stream(counts, self._refresh, options, "update")

    def _refresh(self, updated_counts: DataFrame, batch_id: str) -> None:
        """Re-rank the affected hours. Counts only increase, so only stored top tags and updated tags can qualify."""
        with cached(self._leaders(updated_counts)) as candidates:
            current_top_tags = self.table.read().join(
                candidates, "hour_start", "left_semi"
            )
            counts = (
                candidates.unionByName(current_top_tags)
                .groupBy("hour_start", "tag")
                .agg(F.max("count").alias("count"))
            )
            self.table.upsert(self._leaders(counts), batch_id)

    def _leaders(self, counts: DataFrame) -> DataFrame:
        return top_per_group(counts, ["hour_start"], [desc("count"), "tag"], self._size)


class HashtagHeavyHitters:
    """Estimates the most frequent tags of an entire stream using a fixed-size summary.

    Implements the mergeable Misra-Gries summary of Agarwal et al., "Mergeable Summaries" (2012). Regardless of batch
    boundaries, it never overcounts, and undercounts by at most the total occurrences divided by ``counters``.
    """

    def __init__(self, spark: SparkSession, path: str, counters: int = 2_000):
        self.summary = Table(
            spark, path, "tag string, approx_count bigint, total_uses bigint"
        )
        self._counters = counters

    def start(self, messages: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Start a streaming query over JSON messages."""
        occurrences = decode_posts(messages, "text").select(
            explode(text_tags("post.text")).alias("tag")
        )
        return start_stream(occurrences, self.add, options)

    def add(self, occurrences: DataFrame, batch_id: str) -> None:
        """Merge a batch with one row per ``tag`` occurrence into the summary."""
        previous_summary = self.summary.read()
        with cached(
            occurrences.groupBy("tag").agg(count("*").alias("approx_count"))
        ) as counts:
            totals = counts.select("approx_count").union(
                previous_summary.agg(F.max("total_uses"))
            )
            (total_uses,) = totals.agg(F.sum("approx_count")).first()
            merged = counts.unionByName(previous_summary.drop("total_uses"))
            total = lit(total_uses).cast("bigint")
            self.summary.replace(
                self._shrunk(merged).withColumn("total_uses", total), batch_id
            )

    def frequent(self, min_support: float = 0.005) -> DataFrame:
        """Return all tags whose share of occurrences may be at least ``min_support``, given the error bound."""
        min_estimate = (min_support - 1 / self._counters) * col("total_uses")
        return self.summary.read().filter(col("approx_count") >= min_estimate)

    def _shrunk(self, counts: DataFrame) -> DataFrame:
        """Keep the largest counts. If all counters are in use, subtract the smallest retained count from each."""
        global_window = Window.partitionBy()
        is_full = count("*").over(global_window) == self._counters
        decrement = when(is_full, F.min("merged").over(global_window)).otherwise(0)
        return (
            counts.groupBy("tag")
            .agg(F.sum("approx_count").alias("merged"))
            .orderBy(desc("merged"), "tag")
            .limit(self._counters)
            .select("tag", (col("merged") - decrement).alias("approx_count"))
        )
