"""Jobs that persist posts to tables: topic archiving, consumer logging and backfills."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from tagtide.functions.columns import alias_columns
from tagtide.functions.times import utc_date
from tagtide.operators.decoding import decode_posts, decode_timed_posts
from tagtide.operators.ranking import first_per_key
from tagtide.operators.tracking import Keywords
from tagtide.schemas import (
    DATE,
    LOG_ORDER,
    LONG,
    MESSAGE_KEY,
    POST,
    STRING,
    TIMESTAMP,
    extend,
    struct,
)
from tagtide.sinks.tables import Quarantine, Table
from tagtide.sources.topics import OFFSETS_SCHEMA
from tagtide.workspace import cached

# Schema of the deduplicated posts table. The origin column records whether a post came from the topic or a backfill.
UNIQUE_POST_SCHEMA = extend(POST, event_time=TIMESTAMP, origin=STRING)


class TopicArchive:
    """Exactly-once archive of a JSON topic. Posts are partitioned by event day; invalid messages are quarantined."""

    def __init__(self, spark: SparkSession, path: str):
        schema = extend(
            POST,
            partition_id=LONG,
            log_offset=LONG,
            logged_at=TIMESTAMP,
            event_time=TIMESTAMP,
            event_day=DATE,
        )
        self.posts = Table(spark, f"{path}/posts", schema, partition_by=["event_day"])
        self.quarantine = Quarantine(spark, f"{path}/quarantine")

    def write(self, messages: DataFrame, batch_id: str) -> None:
        """Archive a micro-batch idempotently. A retry after a failure writes only the missing output."""
        if self.posts.has_batch(batch_id):
            return
        rejection_reason = (
            when(col("post").isNull(), "malformed")
            .when(col("post.id").isNull(), "no_id")
            .when(col("event_time").isNull(), "no_event_time")
        )
        event_day = utc_date("event_time").alias("event_day")
        with self.quarantine.screen(
            decode_timed_posts(messages), rejection_reason, batch_id
        ) as valid_posts:
            self.posts.append(
                valid_posts.select("post.*", *LOG_ORDER, "event_time", event_day),
                batch_id,
            )

    def outcomes(self) -> DataFrame:
        """Return each message's outcome: ``archived`` or its quarantine reason."""
        posts = self.posts.read().withColumn("outcome", lit("archived"))
        archived = posts.select(*MESSAGE_KEY, "outcome", "event_day", "id", "text")
        rejected = self.quarantine.read().select(
            *MESSAGE_KEY, col("reason").alias("outcome")
        )
        return archived.unionByName(rejected, allowMissingColumns=True)


class ConsumerLog:
    """Stores consumed posts and the offsets from which a later consumer can resume."""

    def __init__(self, spark: SparkSession, path: str):
        schema = struct(
            partition_id=LONG, log_offset=LONG, logged_at=TIMESTAMP, post=POST
        )
        self.posts = Table(spark, f"{path}/posts", schema)
        self.offsets = Table(spark, f"{path}/offsets", OFFSETS_SCHEMA)

    def write(self, messages: DataFrame, batch_id: str) -> None:
        """Write a micro-batch, then commit its offsets, so the offsets are never ahead of the stored data."""
        next_offsets = (
            messages.select(
                "partition_id", (col("log_offset") + 1).alias("next_offset")
            )
            .unionByName(self.offsets.read())
            .groupBy("partition_id")
            .agg(F.max("next_offset").alias("next_offset"))
        )
        with cached(messages):
            self.posts.append(decode_posts(messages), batch_id)
            self.offsets.replace(next_offsets, batch_id)

    def summary(self, topic_messages: DataFrame) -> DataFrame:
        """Return consumption metrics for each topic partition, including partitions with no consumed messages."""
        metrics = alias_columns(
            start_offset=F.min("log_offset"),
            messages=count("*"),
            malformed=count_if(col("post").isNull()),
            posts=count_distinct("post.id"),
        )
        return (
            topic_messages.select("partition_id")
            .distinct()
            .join(
                self.posts.read().groupBy("partition_id").agg(*metrics),
                "partition_id",
                "left",
            )
            .join(self.offsets.read(), "partition_id", "left")
            .select(
                "partition_id",
                "start_offset",
                "next_offset",
                "messages",
                "malformed",
                "posts",
            )
            .fillna(0, ["messages", "malformed", "posts"])
        )


def insert_deduplicated_posts(table: Table, messages: DataFrame) -> None:
    """Deduplicate JSON topic messages by post ID, keeping the first, and insert posts not already in the table."""
    _insert_missing(table, decode_timed_posts(messages), LOG_ORDER, "topic")


def backfill(table: Table, captured_lines: DataFrame, keywords: Keywords) -> None:
    """Insert tracked posts that were captured but are missing from the deduplicated posts table.

    Existing posts are never overwritten, so the backfill is idempotent.
    """
    posts = decode_timed_posts(captured_lines.withColumnRenamed("line_text", "payload"))
    _insert_missing(
        table, keywords.track(posts, "post.text"), ("file_name", "line_no"), "backfill"
    )


def _insert_missing(
    table: Table, posts: DataFrame, order_by: tuple[str, ...], origin: str
) -> None:
    candidates = posts.select("post.*", "event_time", *order_by).filter(
        col("id").isNotNull()
    )
    new_posts = first_per_key(candidates, ["id"], order_by).join(
        table.read(), "id", "left_anti"
    )
    table.append(new_posts.withColumn("origin", lit(origin)))
