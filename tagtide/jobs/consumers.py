"""Filters and running aggregations over topic messages. Each works on both streaming and batch DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tagtide.functions.columns import alias_columns
from tagtide.operators.basic import (
    count_by,
    filter_contains,
    filter_greater,
    min_max,
    project,
    union_all,
)
from tagtide.operators.decoding import (
    decode_posts,
    decode_timed_posts,
    prefilter_by_phrase,
    decode_valid_records,
)
from tagtide.schemas import MESSAGE_KEY
from tagtide.streaming.deduplication import (
    deduplicate,
    deduplicate_recent,
    deduplicate_within,
)
from tagtide.streaming.windows import WATERMARK_DELAY

LANGUAGE_COLUMN = "post.user.lang"
FOLLOWERS_COLUMN = "post.user.followers_count"

# Default filter values for the consumers.
WATCHED_LANGUAGE = "en"
WATCHED_PHRASE = "big data"
FOLLOWER_THRESHOLD = 100


def posts_by_user_language(
    messages: DataFrame, code: str = WATCHED_LANGUAGE
) -> DataFrame:
    """Return posts whose author's language setting contains ``code``, so ``en`` also matches ``en-gb``."""
    posts = filter_contains(
        decode_posts(messages, "id", "text", "user.lang"), LANGUAGE_COLUMN, code
    )
    return project(posts, *MESSAGE_KEY, "post.id", "post.text", LANGUAGE_COLUMN)


def texts_with_phrase(messages: DataFrame, phrase: str = WATCHED_PHRASE) -> DataFrame:
    """Return the decoded ``text`` of each post that contains ``phrase``."""
    posts = decode_posts(prefilter_by_phrase(messages, phrase), "text")
    return project(filter_contains(posts, "post.text", phrase), "post.text")


def followers_above(
    messages: DataFrame, threshold: int = FOLLOWER_THRESHOLD
) -> DataFrame:
    """Return the ``followers_count`` of each post whose author has more than ``threshold`` followers."""
    posts = decode_posts(messages, "user.followers_count")
    return project(filter_greater(posts, FOLLOWERS_COLUMN, threshold), FOLLOWERS_COLUMN)


def messages_per_language(messages: DataFrame) -> DataFrame:
    """Count messages per user language, most frequent first. Messages without a language are grouped under null."""
    return count_by(decode_posts(messages, "user.lang"), LANGUAGE_COLUMN, sort=True)


def messages_per_follower_count(messages: DataFrame) -> DataFrame:
    """Count messages per exact follower count. The key has high cardinality, so use update mode when streaming."""
    return count_by(decode_posts(messages, "user.followers_count"), FOLLOWERS_COLUMN)


def follower_extremes(messages: DataFrame) -> DataFrame:
    """Return one row with the minimum and maximum follower counts."""
    return min_max(
        decode_posts(messages, "user.followers_count"), FOLLOWERS_COLUMN, "followers"
    )


def unique_posts(messages: DataFrame, thin: bool = True) -> DataFrame:
    """Deduplicate messages by post id, regardless of how far apart the duplicates arrive."""
    user_id = col("post.user.id").alias("user_id")
    return (
        decode_timed_posts(messages, "id", "text", "user.id")
        .select("post.id", *MESSAGE_KEY, "event_time", user_id, "post.text")
        .dropna(subset=["id"])
        .transform(deduplicate, ["id"], thin)
    )


def recent_unique_posts(
    messages: DataFrame, watermark: str = WATERMARK_DELAY
) -> DataFrame:
    """Deduplicate by post id and event time with bounded state. Messages older than the watermark are dropped."""
    return (
        decode_timed_posts(messages, "id", "text")
        .select("post.id", "event_time", "post.text")
        .dropna(subset=["id", "event_time"])
        .transform(deduplicate_recent, ["id"], "event_time", watermark)
    )


def posts_without_resends(
    messages: DataFrame, delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Deduplicate messages logged within ``delay`` of each other by post id, with bounded state. No post is lost."""
    return (
        decode_posts(messages, "id", "text")
        .select(*MESSAGE_KEY, "logged_at", "post.id", "post.text")
        .dropna(subset=["id"])
        .transform(deduplicate_within, ["id"], "logged_at", delay)
    )


def union_json_and_delimited_posts(
    json_messages: DataFrame, delimited_messages: DataFrame
) -> DataFrame:
    """Union both topics' posts that have an id into one schema, tagged with their ``origin``. Duplicates are kept."""
    posts = decode_timed_posts(
        json_messages, "id", "text", "user.id", "user.followers_count"
    )
    json_posts = posts.filter(col("post.id").isNotNull()).select(
        lit("json").alias("origin"),
        *MESSAGE_KEY,
        *alias_columns(
            id="post.id",
            posted_at="event_time",
            text="post.text",
            user_id="post.user.id",
        ),
        col(FOLLOWERS_COLUMN).cast("bigint").alias("followers_count"),
    )
    delimited_posts = decode_valid_records(delimited_messages).select(
        lit("delimited").alias("origin"),
        *MESSAGE_KEY,
        *alias_columns(
            id="tweet_id", posted_at="created_at", text="text", user_id="user_id"
        ),
        col("user_followers_count").alias("followers_count"),
    )
    return union_all([json_posts, delimited_posts])
