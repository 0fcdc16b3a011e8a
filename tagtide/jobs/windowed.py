"""Event-time window counts over the JSON topic. Messages without an event time are excluded."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
)

from tagtide.functions.text import client_name
from tagtide.functions.times import add_duration
from tagtide.jobs.consumers import (
    FOLLOWER_THRESHOLD,
    FOLLOWERS_COLUMN,
    LANGUAGE_COLUMN,
    WATCHED_LANGUAGE,
    WATCHED_PHRASE,
)
from tagtide.operators.basic import filter_contains, filter_greater
from tagtide.operators.decoding import decode_timed_posts, prefilter_by_phrase
from tagtide.operators.tracking import Keywords
from tagtide.sinks.tables import KeyedTable
from tagtide.streaming.deduplication import deduplicate
from tagtide.streaming.metrics import with_input_metrics
from tagtide.streaming.windows import (
    HOURLY_WINDOWS,
    SLIDING_WINDOWS,
    WATERMARK_DELAY,
    TimeWindowSpec,
    flatten_window,
    window_counts,
)
from tagtide.workspace import materialize

LANGUAGE_WINDOW_SCHEMA = (
    "window_start timestamp, window_end timestamp, lang string, count bigint"
)
LANGUAGE_WINDOW_KEY = ("window_start", "lang")

# 2**12 HyperLogLog registers give a standard error of 1.6% in 4 KB.
_AUTHOR_SKETCH_BITS = 12


def language_windows(
    messages: DataFrame,
    windows: TimeWindowSpec = SLIDING_WINDOWS,
    watermark: str | None = WATERMARK_DELAY,
    observed: bool = False,
) -> DataFrame:
    """Count messages per window and user language. If ``observed``, progress reports also count invalid messages."""
    posts = decode_timed_posts(messages, "user.lang")
    if observed:
        posts = with_input_metrics(posts)
    return window_counts(
        posts.select("event_time", LANGUAGE_COLUMN), ["lang"], windows, watermark
    )


def unique_language_windows(
    messages: DataFrame, windows: TimeWindowSpec = SLIDING_WINDOWS
) -> DataFrame:
    """Count posts per window and user language, deduplicated by id, event time and language."""
    return (
        decode_timed_posts(messages, "id", "user.lang")
        .select("post.id", "event_time", LANGUAGE_COLUMN)
        .dropna(subset=["id", "event_time"])
        .transform(deduplicate, ["id", "event_time", "lang"])
        .transform(window_counts, ["lang"], windows)
    )


def author_windows(
    messages: DataFrame,
    windows: TimeWindowSpec = SLIDING_WINDOWS,
    watermark: str | None = None,
) -> DataFrame:
    """Count messages and estimate distinct authors per window and user language, in at most 4 KB of state each."""
    posts = decode_timed_posts(messages, "user.id", "user.lang")
    approx_authors = hll_sketch_estimate(
        hll_sketch_agg("post.user.id", _AUTHOR_SKETCH_BITS)
    )
    return window_counts(
        posts, [LANGUAGE_COLUMN], windows, watermark, approx_authors=approx_authors
    )


def client_windows(
    messages: DataFrame,
    windows: TimeWindowSpec = HOURLY_WINDOWS,
    watermark: str | None = None,
) -> DataFrame:
    """Count messages per window and client app."""
    posts = decode_timed_posts(messages, "source").withColumn(
        "client", client_name("post.source")
    )
    return window_counts(
        posts.select("event_time", "client"), ["client"], windows, watermark
    )


def count_keyword_windows(
    messages: DataFrame,
    keywords: Keywords,
    windows: TimeWindowSpec = SLIDING_WINDOWS,
    watermark: str | None = None,
) -> DataFrame:
    """Count messages per window and tracked keyword. A message counts once for each keyword among its tags."""
    matches = keywords.per_keyword(decode_timed_posts(messages, "text"), "post.text")
    return window_counts(
        matches.select("event_time", "keyword"), ["keyword"], windows, watermark
    )


def influential_windows(
    messages: DataFrame,
    language: str = WATCHED_LANGUAGE,
    phrase: str = WATCHED_PHRASE,
    threshold: int = FOLLOWER_THRESHOLD,
    windows: TimeWindowSpec = SLIDING_WINDOWS,
) -> DataFrame:
    """Aggregate ``phrase`` mentions and reach per window for ``language`` accounts above ``threshold`` followers."""
    posts = (
        prefilter_by_phrase(messages, phrase)
        .transform(decode_timed_posts, "text", "user.lang", "user.followers_count")
        .transform(filter_contains, LANGUAGE_COLUMN, language)
        .transform(filter_contains, "post.text", phrase)
        .transform(filter_greater, FOLLOWERS_COLUMN, threshold)
    )
    return window_counts(
        posts.select("event_time", FOLLOWERS_COLUMN),
        windows=windows,
        min_followers=F.min("followers_count"),
        max_followers=F.max("followers_count"),
        reach=F.sum("followers_count"),
    )


def recount_language_windows(
    messages: DataFrame,
    grace_period: timedelta = timedelta(minutes=7),
    windows: TimeWindowSpec = SLIDING_WINDOWS,
) -> DataFrame:
    """Compute provisional and final counts of stored messages per window and language.

    The provisional count covers messages that arrived before the window end plus ``grace_period``. The final count
    also includes late messages.
    """
    return (
        decode_timed_posts(messages, "user.lang")
        .select(windows.of("event_time"), LANGUAGE_COLUMN, "logged_at")
        .groupBy("window", "lang")
        .agg(
            count_if(col("logged_at") < add_duration("window.end", grace_period)).alias(
                "provisional_count"
            ),
            count("*").alias("final_count"),
            F.max("logged_at").alias("last_arrival"),
        )
        .transform(flatten_window)
    )


def correct_language_windows(messages: DataFrame, table: KeyedTable) -> DataFrame:
    """Write provisional counts to ``table``, then upsert and return the corrections for late messages."""
    recount = materialize(recount_language_windows(messages))
    provisional = recount.filter(col("provisional_count") > 0)
    table.upsert(provisional.withColumn("count", col("provisional_count")))
    corrections = recount.filter(col("provisional_count") != col("final_count"))
    table.upsert(corrections.withColumn("count", col("final_count")))
    return corrections
