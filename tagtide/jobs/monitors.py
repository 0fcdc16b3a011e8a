"""Monitoring consumers that print or dump topics, search for phrases, and record batch metrics."""

from collections.abc import Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions.columns import alias_columns
from tagtide.functions.records import NULL_FIELD
from tagtide.functions.times import utc_date
from tagtide.operators.basic import filter_payload, union_all
from tagtide.operators.decoding import (
    decode_posts,
    decode_timed_posts,
    with_payload_text,
)
from tagtide.schemas import LONG, MESSAGE_KEY, POST, extend
from tagtide.sinks.console import Console
from tagtide.sinks.tables import Table
from tagtide.sources.topics import EARLIEST, LATEST, StartPosition, Topic, open_topic
from tagtide.streaming.metrics import build_input_quality_metrics
from tagtide.streaming.runner import (
    BatchWriter,
    StreamOptions,
    fan_out,
    start_sink,
    start_stream,
)
from tagtide.workspace import cached

# Phrases to search for in raw messages. Matches for the first phrase are also printed to the console.
WATCHED_PHRASES = ("Artificial Intelligence", "big data")


def subscribe(
    topics: Sequence[Topic], checkpoint: str, start: StartPosition = LATEST
) -> DataFrame:
    """Union several topics into one stream, with the payload as text and a ``topic`` name column."""
    streams = (
        topic.read_stream(start, checkpoint).select(lit(topic.name).alias("topic"), "*")
        for topic in topics
    )
    return with_payload_text(union_all(streams))


def tail(
    spark: SparkSession,
    addresses: Sequence[str],
    options: StreamOptions,
    group: str | None = None,
    start: StartPosition = LATEST,
    contains: str | None = None,
    writer: BatchWriter | None = None,
) -> StreamingQuery:
    """Subscribe to topics as a consumer ``group``, and print new messages on every trigger until stopped.

    ``contains`` filters messages by substring. ``writer`` receives each full batch after it is printed.
    """
    topics = [open_topic(spark, address, group=group) for address in addresses]
    messages = subscribe(topics, options.checkpoint, start)
    if contains:
        messages = filter_payload(messages, contains)
    return start_stream(
        messages, fan_out(Console().write, *filter(None, [writer])), options
    )


def dump_records(
    topics: Sequence[Topic],
    path: str,
    options: StreamOptions,
    start: StartPosition = EARLIEST,
) -> StreamingQuery:
    """Write raw payloads to newline-delimited text files partitioned by topic. Nulls are written as ``null``.

    Spark's file sink logs the files of each batch, so a restart does not write duplicates.
    """
    messages = subscribe(topics, options.checkpoint, start)
    lines = messages.select(
        "topic", coalesce("payload", lit(NULL_FIELD)).alias("value")
    )
    return start_sink(lines, "text", options, partition_by=["topic"], path=path)


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump as ``topic`` and ``line`` columns. Only a line feed is treated as a line separator."""
    lines = spark.read.schema("line string, topic string").text(path, lineSep="\n")
    if not lines.inputFiles():
        # With no partition directory to infer it from, Spark would treat topic as a second text data column.
        lines = lines.withColumn("topic", lit(""))
    return lines.select("topic", "line")


class PhraseMonitor:
    """Stores raw messages that contain a watched phrase, partitioned by phrase, along with all decoded posts.

    The whole payload is searched, so a phrase in a profile or in a malformed message also matches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        console: Console,
        phrases: Sequence[str] = WATCHED_PHRASES,
    ):
        hits_schema = (
            "phrase string, partition_id bigint, log_offset bigint, payload string"
        )
        self.hits = Table(spark, f"{path}/hits", hits_schema, partition_by=["phrase"])
        self.posts = Table(
            spark, f"{path}/posts", extend(POST, partition_id=LONG, log_offset=LONG)
        )
        self._console = console
        self._phrases = list(dict.fromkeys(phrases))

    def write(self, messages: DataFrame, batch_id: str) -> None:
        """Store one batch's phrase matches and decoded posts, and print the matches for the first phrase."""
        matches = [
            when(col("payload").contains(phrase), phrase) for phrase in self._phrases
        ]
        phrase = explode(array_compact(array(*matches))).alias("phrase")
        hits = with_payload_text(messages).select(phrase, *MESSAGE_KEY, "payload")
        with cached(messages):
            self.hits.append(hits, batch_id)
            self._console.write(
                hits.filter(col("phrase") == self._phrases[0]), batch_id
            )
            self.posts.append(
                decode_posts(messages).select("post.*", *MESSAGE_KEY), batch_id
            )


class BatchMetrics:
    """Records one row of metrics per batch of the JSON topic, with its input, invalid and late row counts.

    Late messages are counted individually. Spark's built-in metric counts pre-aggregated window rows instead.
    """

    SCHEMA = """
        batch_day date, input_rows bigint, malformed_rows bigint, no_time_rows bigint,
        late_rows bigint, max_event_time timestamp, watermark timestamp
    """

    def __init__(
        self, spark: SparkSession, path: str, delay: timedelta = timedelta(minutes=7)
    ):
        self.table = Table(spark, path, self.SCHEMA)
        self._delay = delay

    def start(self, messages: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Record metrics for each batch of a message stream. The watermark resumes from the last stored row."""
        last_row = self.table.read_commits(self.table.live_commits(limit=1))
        watermark = self._watermark_after(last_row.toArrow())
        metrics = [
            *build_input_quality_metrics(),
            *alias_columns(
                batch_day=F.min(utc_date("logged_at")),
                max_event_time=F.max("event_time"),
            ),
        ]

        def write_batch(posts: DataFrame, batch_id: str) -> None:
            nonlocal watermark
            lateness_metrics = alias_columns(
                late_rows=count_if(col("event_time") < watermark), watermark=watermark
            )
            metrics_row = posts.agg(*metrics, *lateness_metrics).toArrow()
            self.table.append(posts.sparkSession.createDataFrame(metrics_row), batch_id)
            watermark = self._watermark_after(metrics_row)

        return start_stream(
            decode_timed_posts(messages, "timestamp_ms").drop("payload"),
            write_batch,
            options,
        )

    def _watermark_after(self, metrics: pa.Table) -> Column:
        """Compute the next watermark from a batch's metrics row. It is null before the first batch."""
        watermarks, max_times = (
            metrics[name].drop_null().to_pylist()
            for name in ("watermark", "max_event_time")
        )
        return lit(
            max(
                [*watermarks, *(time - self._delay for time in max_times)], default=None
            )
        ).cast("timestamp")
