"""Producers that filter posts from the feed and publish them as keyless messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    regexp_replace,
    to_json,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions.columns import alias_columns
from tagtide.operators.decoding import decode_posts, decode_records
from tagtide.operators.encoding import (
    record_as_post,
    record_payload,
    status_as_post,
    statuses_as_records,
)
from tagtide.operators.tracking import Keywords
from tagtide.schemas import LONG, POST, STRING, extend, struct
from tagtide.sinks.tables import Quarantine
from tagtide.sources.topics import Topic
from tagtide.streaming.runner import StreamOptions, start_stream

# A routed message is a regular post plus metadata on why it was routed to its topic.
ROUTED_POST_SCHEMA = extend(
    POST, route=struct(file_name=STRING, matched=STRING, received_us=LONG)
)


def publish_raw_posts(
    lines: DataFrame, keywords: Keywords, topic: Topic, options: StreamOptions
) -> StreamingQuery:
    """Publish each captured ``line_text`` unchanged if it is a JSON post with a tracked tag in its text."""

    def write_batch(posts: DataFrame, batch_id: str) -> None:
        topic.publish(keywords.track(posts, "post.text").select("payload"), batch_id)

    payloads = lines.select(col("line_text").alias("payload"))
    return start_stream(decode_posts(payloads, "text"), write_batch, options)


def publish_posts(
    statuses: DataFrame, keywords: Keywords, topic: Topic, options: StreamOptions
) -> StreamingQuery:
    """Publish each status that has a tracked tag as a JSON post."""
    message_columns = alias_columns(
        logged_at="received_at", payload=to_json(status_as_post())
    )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        topic.publish(
            keywords.track(batch_df, "text").select(*message_columns), batch_id
        )

    return start_stream(statuses, write_batch, options)


def publish_records(
    statuses: DataFrame, keywords: Keywords, topic: Topic, options: StreamOptions
) -> StreamingQuery:
    """Publish each status that has a tracked tag as a delimited record."""
    message_columns = alias_columns(logged_at="received_at", payload=record_payload())

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        topic.publish(
            statuses_as_records(keywords.track(batch_df, "text")).select(
                *message_columns
            ),
            batch_id,
        )

    return start_stream(statuses, write_batch, options)


def route_posts(
    statuses: DataFrame, keywords: Keywords, topics: Topic, options: StreamOptions
) -> StreamingQuery:
    """Route matching posts to one topic per keyword file under ``topics``, in a single pass over the feed."""
    route_fields = alias_columns(
        file_name="file_name",
        matched=array_join("matched", ","),
        received_us=unix_micros("received_at"),
    )
    payload = to_json(status_as_post(route=F.struct(*route_fields)))
    message_columns = alias_columns(
        topic=sanitize_topic_name(col("file_name")),
        logged_at="received_at",
        payload=payload,
    )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        topics.publish(
            keywords.per_file(batch_df, "text").select(*message_columns), batch_id
        )

    return start_stream(statuses, write_batch, options)


def sanitize_topic_name(file_name: Column) -> Column:
    """Convert a keyword file name to a valid topic name. Altered names get a checksum suffix to avoid collisions."""
    sanitized = regexp_replace(file_name, r"[^\w.-]", "_")
    with_checksum = concat_ws("-", sanitized, F.hex(crc32(file_name)))
    return when(file_name.rlike(r"\A[\w.-]+\z"), file_name).otherwise(with_checksum)


def migrate_records(
    messages: DataFrame, topic: Topic, quarantine: Quarantine, options: StreamOptions
) -> StreamingQuery:
    """Publish each valid record of the delimited topic as a JSON post, so that JSON consumers can read it."""
    payload = to_json(record_as_post()).alias("payload")

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        with quarantine.screen(
            decode_records(batch_df), "rejection", batch_id
        ) as valid_records:
            topic.publish(valid_records.select("logged_at", payload), batch_id)

    return start_stream(messages, write_batch, options)
