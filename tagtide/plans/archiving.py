"""Post archiving and archive maintenance."""

import logging
from datetime import UTC, date, datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tagtide.functions.columns import alias_columns
from tagtide.jobs import archive
from tagtide.jobs.notices import apply_notices
from tagtide.jobs.raw_archive import RawArchive
from tagtide.operators.basic import union_all
from tagtide.operators.decoding import with_payload_text
from tagtide.plans.run import Run
from tagtide.schemas import MESSAGE_KEY
from tagtide.sinks.rewritable import RewritableTable
from tagtide.sinks.tables import Table
from tagtide.sources.replay import even_slices
from tagtide.sources.tables import (
    read_keywords,
    read_notices,
    read_posts,
    repartition_if_needed,
    table_path,
)
from tagtide.sources.topics import FolderTopic, StartPosition
from tagtide.streaming.runner import start_stream

NEW_YEAR_2019 = datetime(2019, 1, 1, tzinfo=UTC)
RETENTION_START_DATE = date(2018, 12, 29)

_ARCHIVE_BATCHES = 3
_INJECTED_FAILURE_MESSAGE = (
    "recovery drill: failing on purpose after a batch was written"
)

_log = logging.getLogger(__name__)


def archive_topic_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery: archive the JSON topic, inject a failure before the first batch is committed, and restart.

    Returns the outcome of each message. Every message must appear exactly once.
    """
    run = Run(spark, data_dir, "archive_topic_restart")
    topic_archive = archive.TopicArchive(spark, run.path("archive"))

    def write_and_fail(messages: DataFrame, batch_id: str) -> None:
        topic_archive.write(messages, batch_id)
        raise RuntimeError(_INJECTED_FAILURE_MESSAGE)

    try:
        start_stream(run.stream(), write_and_fail, run.options()).awaitTermination()
    except StreamingQueryException as exc:
        if _INJECTED_FAILURE_MESSAGE not in str(exc):
            raise
    start_stream(run.stream(), topic_archive.write, run.options()).awaitTermination()
    return topic_archive.outcomes()


def replay_from_time(
    spark: SparkSession, data_dir: str, start: StartPosition = NEW_YEAR_2019
) -> DataFrame:
    """Replay the JSON topic from ``start`` with a new consumer and summarize the messages read per partition."""
    run = Run(spark, data_dir, "replay_from_time")
    topic = FolderTopic(spark, table_path(data_dir, "json_messages"))
    consumer_log = archive.ConsumerLog(spark, run.path("consumer"))
    options = run.options()
    messages = repartition_if_needed(
        topic.read_stream(start, options.checkpoint), topic.path
    )
    start_stream(messages, consumer_log.write, options).awaitTermination()
    return consumer_log.summary(topic.read())


def backfill_missing_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's deduplicated posts, backfilled with tracked posts found only in the capture files."""
    run = Run(spark, data_dir, "backfill_missing_posts")
    posts_table = Table(spark, run.path("posts"), archive.UNIQUE_POST_SCHEMA)
    archive.insert_deduplicated_posts(posts_table, run.table("json_messages"))
    archive.backfill(
        posts_table, run.table("feed_lines"), read_keywords(spark, data_dir)
    )
    return posts_table.read().select(
        "id", "origin", "event_time", col("user.id").alias("user_id"), "text"
    )


def apply_feed_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored posts after applying the feed's deletion and location-scrub notices."""
    run = Run(spark, data_dir, "apply_feed_notices", ["statuses"])
    current_posts = read_posts(spark, data_dir).withColumn("scrubbed", lit(False))
    posts_table = RewritableTable(spark, run.path("posts"), current_posts.schema)
    posts_table.append(current_posts)
    superseded = apply_notices(
        posts_table, run.table("feed_notices"), "status_id", ["geo", "place"]
    )
    _log.info("withdrawn data remains only in: %s", superseded)
    location_cols = alias_columns(
        latitude="geo.latitude", longitude="geo.longitude", place_name="place.name"
    )
    return posts_table.read().select(
        "status_id", "user_id", "text", *location_cols, "scrubbed"
    )


def maintain_topic_archive(
    spark: SparkSession, data_dir: str, keep_from: date = RETENTION_START_DATE
) -> DataFrame:
    """Return both topics' raw archive after enforcing retention, purging withdrawn data and compacting small files."""
    run = Run(
        spark,
        data_dir,
        "maintain_topic_archive",
        ["json_messages", "delimited_messages"],
    )
    raw_archive = RawArchive(spark, run.path("archive"))
    batch_col = even_slices(run.table(), "logged_at", _ARCHIVE_BATCHES)
    messages = union_all(
        topic.read().withColumn("topic", lit(topic.name)) for topic in run.topics()
    )
    for batch_number in range(_ARCHIVE_BATCHES):
        raw_archive.write(messages.filter(batch_col == batch_number))
    raw_archive.maintain(read_notices(spark, data_dir), keep_from).write.json(
        run.path("report")
    )
    _log.info("rows and files per day, before and after: %s", run.path("report"))
    return with_payload_text(raw_archive.table.read()).select(
        "topic", *MESSAGE_KEY, "log_day", "payload"
    )
