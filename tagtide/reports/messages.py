"""Reports for inspecting message payloads in the JSON and delimited topics."""

import re
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    from_json,
    get,
    inline,
    lit,
    posexplode,
    size,
    when,
)
from pyspark.sql.types import ArrayType

from tagtide.functions.columns import with_pushdown_barrier, alias_columns
from tagtide.functions.json_text import STRING_MARKER, mark_strings, unmark_strings
from tagtide.functions.times import (
    DISPLAY_DATE_FORMAT,
    elapsed_units,
    format_utc,
    parse_feed_date,
    period_start,
    utc_date,
)
from tagtide.operators.decoding import (
    decode_posts,
    decode_records,
    decode_timed_posts,
    with_payload_text,
)
from tagtide.operators.ranking import top_per_group
from tagtide.schemas import LOG_ORDER, MESSAGE_KEY, POST, RECORD, STRING, struct


def flatten_posts(messages: DataFrame) -> DataFrame:
    """Flatten each JSON message into one row of scalar columns. Malformed messages are kept with null post fields."""
    return decode_posts(messages).select(
        *MESSAGE_KEY,
        col("post").isNotNull().alias("well_formed"),
        *(
            f"post.{name}"
            for name in ("created_at", "id", "text", "source", "timestamp_ms")
        ),
        *(
            col(f"post.user.{name}").alias(f"user_{name}")
            for name in POST["user"].dataType.names
        ),
        array_size("post.entities.hashtags").alias("hashtag_count"),
    )


def post_times(messages: DataFrame) -> DataFrame:
    """Return each JSON message's epoch timestamp, its parsed ``created_at`` and their difference in seconds."""
    created_time = parse_feed_date("post.created_at").alias("created_time")
    return (
        decode_timed_posts(messages, "created_at")
        .select(*MESSAGE_KEY, "event_time", created_time)
        .withColumn("gap_seconds", elapsed_units("created_time", "event_time"))
    )


def hashtag_entities(messages: DataFrame) -> DataFrame:
    """Explode each JSON message into one row per hashtag entity, either a plain string or an object with text offsets.

    The offsets are the first two numeric values in ``indices``. For duplicate keys, the last value is used.
    """
    entities, hashtags, text, indices = (
        STRING_MARKER + key for key in ("entities", "hashtags", "text", "indices")
    )
    array_type = ArrayType(STRING)
    element = col("element")
    fields = from_json(
        when(element.startswith("{"), element),
        struct(**{text: STRING, indices: array_type}),
    )
    hashtag = when(element.startswith(STRING_MARKER), element).otherwise(
        col("fields")[text]
    )
    numeric_indices = F.filter(
        col("fields")[indices], lambda value: value.rlike(r"\A-?\d")
    )
    index_from, index_to = (
        get(numeric_indices, position).try_cast("int") for position in (0, 1)
    )
    return (
        messages.withColumn("payload", mark_strings(col("payload").cast("string")))
        .transform(
            decode_posts, schema=struct(**{entities: struct(**{hashtags: array_type})})
        )
        .select(
            *MESSAGE_KEY,
            posexplode(col("post")[entities][hashtags]).alias(
                "tag_position", "element"
            ),
        )
        .withColumn("fields", with_pushdown_barrier(fields))
        .select(
            *MESSAGE_KEY,
            "tag_position",
            *alias_columns(
                hashtag=unmark_strings(hashtag),
                index_from=index_from,
                index_to=index_to,
            ),
        )
        .dropna(subset=["hashtag"])
    )


def find_malformed_records(messages: DataFrame) -> DataFrame:
    """Return the delimited messages that a strict decoder would reject, with the reason and the unparseable fields."""
    reason = coalesce("rejection", when(size("bad_fields") > 0, "bad_value"))
    error_cols = alias_columns(reason=reason, bad_fields=array_join("bad_fields", ","))
    return (
        decode_records(messages)
        .select(*MESSAGE_KEY, "field_count", *error_cols)
        .filter(col("reason").isNotNull())
    )


def record_dates(messages: DataFrame) -> DataFrame:
    """Return each complete record's post and account creation times, as timestamps and UTC dashboard strings."""
    records = decode_records(messages).filter(col("field_count") == len(RECORD))
    return records.select(
        *MESSAGE_KEY,
        "created_at",
        format_utc("created_at", DISPLAY_DATE_FORMAT).alias("created_display"),
        "user_created_at",
        format_utc("user_created_at", DISPLAY_DATE_FORMAT).alias(
            "user_created_display"
        ),
    )


def phrase_hits(messages: DataFrame, phrases: Sequence[str]) -> DataFrame:
    """Compare match counts in the raw payload and the decoded text, per day and phrase."""

    def build_phrase_metrics(phrase: str) -> Column:
        in_raw, in_text, in_description = (
            coalesce(col(column).contains(phrase), lit(False))
            for column in ("payload", "post.text", "post.user.description")
        )
        # By default, case-insensitive matching in Java regexes applies to ASCII letters only.
        in_text_ignore_case = col("post.text").rlike(f"(?i){re.escape(phrase)}")
        return F.struct(
            lit(phrase).alias("phrase"),
            count("*").alias("messages"),
            count_if(in_raw).alias("raw_hits"),
            count_if(in_text).alias("text_hits"),
            count_if(in_description).alias("description_hits"),
            count_if(in_raw & ~in_text).alias("raw_only"),
            count_if(in_text & ~in_raw).alias("text_only"),
            count_if(in_text_ignore_case).alias("any_case_hits"),
        )

    return (
        with_payload_text(decode_posts(messages, "text", "user.description"))
        .groupBy(utc_date("logged_at").alias("log_day"))
        .agg(
            array(*(build_phrase_metrics(phrase) for phrase in phrases)).alias(
                "phrases"
            )
        )
        .select("log_day", inline("phrases"))
    )


def batch_previews(
    messages: DataFrame, interval: timedelta = timedelta(seconds=3), limit: int = 10
) -> DataFrame:
    """Return the size and first ``limit`` messages of each micro-batch, as a streaming consumer would preview them."""
    batched = messages.withColumn("batch_start", period_start("logged_at", interval))
    batch_sizes = batched.groupBy("batch_start").agg(count("*").alias("batch_size"))
    return (
        top_per_group(
            with_payload_text(batched), ["batch_start"], LOG_ORDER, limit, "row_no"
        )
        .join(batch_sizes, "batch_start")
        .select("batch_start", "row_no", "batch_size", *MESSAGE_KEY, "payload")
    )
