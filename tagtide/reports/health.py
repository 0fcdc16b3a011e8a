"""Health metrics for the feed and the topics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    octet_length,
    sha2,
    struct,
    try_add,
    try_divide,
    unhex,
    when,
    zeroifnull,
)

from tagtide.functions.columns import alias_columns
from tagtide.functions.times import HOUR, elapsed_units, period_start
from tagtide.operators.decoding import decode_timed_posts
from tagtide.operators.ranking import first_per_key
from tagtide.operators.skew import with_running_max
from tagtide.schemas import LOG_ORDER, MESSAGE_KEY

CANDIDATE_DELAY_MINUTES = (0, 1, 3, 7, 15, 60, 1440)


def audit_partitions(messages: DataFrame) -> DataFrame:
    """Report the message share, offset gaps, payload bytes and duplicate count of each topic partition.

    ``repeats`` counts messages whose payload already appeared in an earlier message of any partition.
    """
    partition_stats = messages.groupBy("partition_id").agg(
        count("*").alias("messages"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        F.sum(octet_length("payload")).alias("payload_bytes"),
        count("payload").alias("payloads"),
    )
    topic_size = F.sum("messages").over(Window.partitionBy())
    offset_span = col("last_offset") - col("first_offset") + 1
    return (
        partition_stats.join(_count_offset_gaps(messages), "partition_id")
        .join(_count_first_seen_payloads(messages), "partition_id", "left")
        .fillna(0, ["originals", "payload_bytes"])
        .select(
            "partition_id",
            "messages",
            (col("messages") / topic_size).alias("topic_share"),
            "first_offset",
            "last_offset",
            "gaps",
            (offset_span - col("messages")).alias("missing_offsets"),
            "payload_bytes",
            (col("payloads") - col("originals")).alias("repeats"),
        )
    )


def _count_offset_gaps(messages: DataFrame) -> DataFrame:
    """Count gaps per partition as offsets with no predecessor, excluding the first. An anti join avoids a sort."""
    successors = messages.withColumn("log_offset", try_add("log_offset", lit(1)))
    run_starts = messages.join(successors, list(MESSAGE_KEY), "left_anti")
    return run_starts.groupBy("partition_id").agg((count("*") - 1).alias("gaps"))


def _count_first_seen_payloads(messages: DataFrame) -> DataFrame:
    """Count the payloads first seen in each partition. SHA-256 digests are shuffled instead of full payloads."""
    digest = unhex(sha2("payload", 256)).alias("digest")
    digests = messages.dropna(subset=["payload"]).select(*LOG_ORDER, digest)
    first_occurrences = first_per_key(digests, ["digest"], LOG_ORDER)
    return first_occurrences.groupBy("partition_id").agg(count("*").alias("originals"))


def watermark_delays(
    messages: DataFrame, delay_minutes: Sequence[int] = CANDIDATE_DELAY_MINUTES
) -> DataFrame:
    """Count the JSON messages that lag the running maximum event time by more than each candidate watermark delay."""
    timed_posts = decode_timed_posts(messages, "timestamp_ms").dropna(
        subset=["event_time"]
    )
    arrivals = timed_posts.groupBy("logged_at", "event_time").count()
    # Break ties by event time, so messages logged at the same instant do not mark each other as late.
    arrivals = with_running_max(
        arrivals, ["logged_at", "event_time"], "event_time", "newest_seen"
    )

    def build_delay_metrics(minutes: int) -> Column:
        is_late = elapsed_units("event_time", "newest_seen") > minutes * 60
        return struct(
            lit(minutes).alias("delay_minutes"),
            zeroifnull(F.sum("count")).alias("messages"),
            zeroifnull(F.sum(when(is_late, col("count")))).alias("late_messages"),
        )

    return (
        arrivals.agg(
            array(*(build_delay_metrics(minutes) for minutes in delay_minutes)).alias(
                "delays"
            )
        )
        .select(inline("delays"))
        .withColumn("late_share", try_divide("late_messages", "messages"))
    )


def connection_log(notices: DataFrame) -> DataFrame:
    """Summarize deduplicated feed notices per connection: withheld posts, stalls, deletions and geo scrubs."""

    def when_kind(kind: str, value: Column) -> Column:
        return when(col("kind") == kind, value)

    notice_aggs = alias_columns(
        first_notice=F.min("received_at"),
        last_notice=F.max("received_at"),
        withheld=greatest(F.max(when_kind("limit", col("withheld_total"))), lit(0)),
        stalls=count_if(col("kind") == "stall"),
        fullest_percent=F.max(when_kind("stall", col("percent_full"))),
        deletions=count_if(col("kind") == "delete"),
        scrubs=count_if(col("kind") == "scrub_geo"),
    )
    return notices.distinct().groupBy("connection_id").agg(*notice_aggs)


def feed_coverage(statuses: DataFrame, notices: DataFrame) -> DataFrame:
    """Count delivered posts, withheld posts and stalled connections per hour.

    A limit notice carries a connection's running total, so only the increase over the previous maximum is counted.
    """
    hour_start = period_start("received_at", HOUR).alias("hour_start")
    limit_total = when(col("kind") == "limit", col("withheld_total"))
    prior_hours_window = (
        Window.partitionBy("connection_id")
        .orderBy("hour_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hourly_losses = (
        notices.groupBy("connection_id", hour_start)
        .agg(
            greatest(F.max(limit_total), lit(0)).alias("reported"),
            bool_or(col("kind") == "stall").alias("stalled"),
        )
        .withColumn(
            "rise",
            col("reported") - zeroifnull(F.max("reported").over(prior_hours_window)),
        )
        .groupBy("hour_start")
        .agg(
            F.sum(greatest("rise", lit(0))).alias("withheld"),
            count_if("stalled").alias("stalled_connections"),
        )
    )
    return (
        statuses.groupBy(hour_start)
        .agg(count("*").alias("delivered"))
        .join(hourly_losses, "hour_start", "full")
        .fillna(0)
        .withColumn(
            "coverage", try_divide("delivered", col("delivered") + col("withheld"))
        )
    )
