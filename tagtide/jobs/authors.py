"""Per-author consumers: latest profiles, sessionization and flood detection.

None of them uses a watermark, because late messages must be counted. Run them in update mode into a keyed table.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, max_by, struct

from tagtide.functions.times import period_number, add_duration
from tagtide.operators.decoding import decode_timed_posts
from tagtide.schemas import LOG_ORDER
from tagtide.streaming.deduplication import deduplicate
from tagtide.streaming.windows import SLIDING_WINDOWS, TimeWindowSpec, flatten_window

SESSION_GAP = timedelta(minutes=30)

_PROFILE_FIELDS = ("name", "location", "description", "lang", "followers_count")


def newest_profiles(messages: DataFrame) -> DataFrame:
    """Return each author's latest profile by event time. A late-arriving older post does not overwrite it."""
    profile = struct(*(f"post.user.{name}" for name in _PROFILE_FIELDS))
    return (
        _decode_posts_with_author(
            messages, *(f"user.{name}" for name in _PROFILE_FIELDS)
        )
        .groupBy("user_id")
        .agg(
            max_by(profile, struct("event_time", *LOG_ORDER)).alias("profile"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            count("*").alias("messages"),
        )
        .select("user_id", "profile.*", "first_seen", "last_seen", "messages")
    )


def activity_slots(messages: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Aggregate each author's activity by time ``slot``. A slot is ``gap`` long, so it never spans two sessions.

    Unlike Spark's session windows, this aggregates before the shuffle and does not send all of an author's
    messages to one task. It can also emit only updated rows while still accepting arbitrarily late messages.
    """
    return (
        _decode_posts_with_author(messages)
        .groupBy("user_id", period_number("event_time", gap).alias("slot"))
        .agg(
            F.min("event_time").alias("first_post"),
            F.max("event_time").alias("last_post"),
            count("*").alias("messages"),
        )
    )


def sessions(slots: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge stored :func:`activity_slots` into sessions that end after more than ``gap`` of inactivity."""
    user_window = Window.partitionBy("user_id").orderBy("slot")
    is_new_session = col("first_post") > add_duration(
        lag("last_post").over(user_window), gap
    )
    return (
        slots.withColumn("after_pause", is_new_session)
        .withColumn("session", count_if("after_pause").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("first_post").alias("session_start"),
            F.max("last_post").alias("last_post"),
            F.sum("messages").alias("messages"),
        )
        .drop("session")
    )


def flood_alerts(
    messages: DataFrame, min_posts: int = 5, windows: TimeWindowSpec = SLIDING_WINDOWS
) -> DataFrame:
    """Return the windows in which an author wrote at least ``min_posts`` distinct posts.

    A post is counted once per window, but its duplicates still contribute to the first and last timestamps.
    """
    posts = (
        _decode_posts_with_author(messages, "id")
        .select("user_id", "post.id", "event_time")
        .dropna()
    )
    window = windows.of("event_time")
    distinct_posts = deduplicate(
        posts.select(window, "user_id", "id"), ["window", "user_id", "id"]
    )
    event_times = posts.select(window, "user_id", "event_time")
    return (
        distinct_posts.unionByName(event_times, allowMissingColumns=True)
        .groupBy("window", "user_id")
        .agg(
            count("id").alias("posts"),
            F.min("event_time").alias("first_post"),
            F.max("event_time").alias("last_post"),
        )
        .filter(col("posts") >= min_posts)
        .transform(flatten_window)
    )


def _decode_posts_with_author(messages: DataFrame, *fields: str) -> DataFrame:
    """Decode messages, dropping those without a ``user_id`` or an event time."""
    return (
        decode_timed_posts(messages, "user.id", *fields)
        .withColumn("user_id", col("post.user.id"))
        .dropna(subset=["user_id", "event_time"])
    )
