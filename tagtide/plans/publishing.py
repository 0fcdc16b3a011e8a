"""Plans that ingest the feed and publish it to topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_micros

from tagtide.functions.columns import alias_columns
from tagtide.functions.records import extract_post_id
from tagtide.jobs import flows, producers, windowed
from tagtide.operators.decoding import decode_posts, with_payload_text
from tagtide.plans.run import Run
from tagtide.sinks.tables import Table
from tagtide.sources.text_files import read_captured_posts, write_capture_files


def keyword_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hashtags tracked by each keyword file."""
    return (
        Run(spark, data_dir, "keyword_list", ["keyword_lines"])
        .keyword_files()
        .hashtags()
    )


def scan_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the captured feed to JSON Lines files and read them back with the declared schema."""
    run = Run(spark, data_dir, "scan_json_files", ["feed_lines"])
    write_capture_files(run.table(), run.path("captures"))
    user_columns = alias_columns(
        user_id="user.id", user_lang="user.lang", followers_count="user.followers_count"
    )
    posts = read_captured_posts(spark, run.path("captures"))
    return posts.select(
        "id", "created_at", "timestamp_ms", "text", "source", *user_columns
    )


def publish_tracked_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish captured posts with a tracked hashtag as raw JSON, and return the topic's messages."""
    run = Run(spark, data_dir, "publish_tracked_json", ["feed_lines"])
    topic = run.new_topic()
    query = producers.publish_raw_posts(
        run.stream(), run.keyword_files(), topic, run.options()
    )
    query.awaitTermination()
    return with_payload_text(decode_posts(topic.read(), "id")).select(
        "post.id", "payload"
    )


def publish_tracked_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish statuses with a tracked hashtag as delimited records, and return the topic's messages."""
    run = Run(spark, data_dir, "publish_tracked_delimited", ["statuses"])
    topic = run.new_topic()
    query = producers.publish_records(
        run.stream(), run.keyword_files(), topic, run.options()
    )
    query.awaitTermination()
    messages = with_payload_text(topic.read())
    return messages.select(extract_post_id("payload").alias("tweet_id"), "payload")


def route_by_keyword_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route statuses to one topic per keyword file in a single pass, and return the routed messages."""
    run = Run(spark, data_dir, "route_by_keyword_file", ["statuses"])
    topics = run.new_topic("topics")
    query = producers.route_posts(
        run.stream(), run.keyword_files(), topics, run.options()
    )
    query.awaitTermination()
    route_columns = alias_columns(
        file_name="post.route.file_name",
        status_id="post.id",
        received_at=timestamp_micros("post.route.received_us"),
        matched="post.route.matched",
    )
    return decode_posts(
        topics.read(), "id", "route", schema=producers.ROUTED_POST_SCHEMA
    ).select(*route_columns)


def migrate_delimited_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish usable records from the delimited topic as JSON, and return the decoded posts."""
    run = Run(spark, data_dir, "migrate_delimited_to_json", ["delimited_messages"])
    topic = run.new_topic()
    query = producers.migrate_records(
        run.stream(), topic, run.quarantine(), run.options()
    )
    query.awaitTermination()
    user_columns = alias_columns(
        user_id="user.id", user_name="user.name", user_description="user.description"
    )
    posts = decode_posts(topic.read()).select("post.*")
    return posts.select(
        "id",
        "created_at",
        "timestamp_ms",
        "text",
        *user_columns,
        "user.followers_count"
    )


def feed_to_language_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the JSON pipeline end to end: publish tracked statuses, then count messages per language and window."""
    run = Run(spark, data_dir, "feed_to_language_windows", ["statuses"])
    window_table = Table(spark, run.path("windows"), windowed.LANGUAGE_WINDOW_SCHEMA)
    flow = flows.start_language_count_flow(
        run.stream(),
        run.keyword_files(),
        run.new_topic(),
        window_table.replace,
        run.options(),
    )
    flow.consumer.awaitTermination()
    return window_table.read()
