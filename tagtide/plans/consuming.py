"""Plans that filter, aggregate, deduplicate, union and join topic streams."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tagtide.jobs import consumers, pairing
from tagtide.operators.skew import frequent_values, with_global_row_number
from tagtide.plans.run import Run
from tagtide.sinks.tables import Table
from tagtide.sources.replay import run_replay, with_replay_options
from tagtide.sources.tables import scan_table
from tagtide.streaming.clock import fail_on_late_rows


def english_user_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the stream to posts whose user language contains ``en``."""
    run = Run(spark, data_dir, "english_user_posts")
    return run.appended(consumers.posts_by_user_language(run.stream()))


def big_data_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text of streamed posts that mention ``big data``."""
    run = Run(spark, data_dir, "big_data_texts")
    return run.appended(consumers.texts_with_phrase(run.stream()))


def followers_over_100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return follower counts above 100 from the stream, one row per message."""
    run = Run(spark, data_dir, "followers_over_100")
    return run.appended(consumers.followers_above(run.stream()))


def count_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running message count per user language, ranked by descending count."""
    run = Run(spark, data_dir, "count_by_language")
    language_counts = run.completed(consumers.messages_per_language(run.stream()))
    ranked_counts = with_global_row_number(
        language_counts, [desc("count"), "lang"], "sort_position"
    )
    return ranked_counts.withColumn("sort_position", col("sort_position").cast("int"))


def count_by_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running message count, grouped by exact follower count."""
    run = Run(spark, data_dir, "count_by_followers")
    return run.upserted(
        consumers.messages_per_follower_count(run.stream()), ["followers_count"]
    )


def followers_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum follower counts in the stream."""
    run = Run(spark, data_dir, "followers_min_max")
    return run.completed(consumers.follower_extremes(run.stream()))


def union_topic_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union posts from the JSON and delimited topics into one stream."""
    run = Run(
        spark, data_dir, "union_topic_streams", ["json_messages", "delimited_messages"]
    )
    streams = run.stream("json_messages"), run.stream("delimited_messages")
    return run.appended(consumers.union_json_and_delimited_posts(*streams))


def deduplicate_posts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed posts, regardless of how often or how late they are delivered."""
    run = Run(spark, data_dir, "deduplicate_posts_stream")
    return run.appended(
        consumers.unique_posts(run.stream(), thin=run.outgrows_a_task())
    )


def deduplicate_recent_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate posts over daily batches with bounded state, dropping messages older than the watermark."""
    run = Run(spark, data_dir, "deduplicate_recent_stream")
    replay = run.daily_replay()
    return run.appended_in_steps(consumers.recent_unique_posts(replay.stream()), replay)


def deduplicate_ids_bounded_stream(
    spark: SparkSession, data_dir: str, delay: str = "7 minutes"
) -> DataFrame:
    """Drop duplicate posts redelivered within ``delay``, using daily batches and expiring state."""
    run = Run(spark, data_dir, "deduplicate_ids_bounded_stream")
    replay = run.daily_replay()
    return run.appended_in_steps(
        consumers.posts_without_resends(replay.stream(), delay), replay
    )


def join_replies_stream(
    spark: SparkSession, data_dir: str, delay: timedelta = pairing.MAX_DELIVERY_DELAY
) -> DataFrame:
    """Self-join the feed stream to match posts with replies written within 7 minutes.

    Statuses delayed by more than ``delay`` are joined against the stored feed, so no pair is lost.
    """
    run = Run(spark, data_dir, "join_replies_stream", ["statuses"])
    columns = (
        "status_id",
        "user_id",
        "in_reply_to_status_id",
        "created_at",
        "received_at",
    )
    statuses = scan_table(spark, data_dir, "statuses").select(*columns)
    (replay,) = run.ordered_replays("received_at", statuses)
    hot_post_ids = frequent_values(statuses, "in_reply_to_status_id")
    reply_join = pairing.ReplyPairs(
        spark,
        run.path("pairs"),
        delay=delay,
        viral_posts=hot_post_ids,
        thin=run.outgrows_a_task(),
    )
    run_replay(
        reply_join.start(
            replay.stream(), replay.stream(), with_replay_options(run.options())
        ),
        replay,
    )
    reply_join.catch_up(statuses)
    return reply_join.table.read()


def join_topics_outer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join the delimited stream to the JSON stream to find missing or mismatched JSON posts."""
    run = Run(
        spark,
        data_dir,
        "join_topics_outer_stream",
        ["delimited_messages", "json_messages"],
    )
    record_replay, post_replay = run.ordered_replays(
        "logged_at", run.table(), run.table("json_messages")
    )
    table = Table(spark, run.path("comparison"), pairing.COMPARISON_SCHEMA)
    query = pairing.compare_topics(
        record_replay.stream(),
        post_replay.stream(),
        table.append,
        with_replay_options(run.options()),
    )
    run_replay(query, record_replay, post_replay, after_batch=fail_on_late_rows)
    pairing.flush_unmatched_records(table, query, run.table())
    return table.read()
