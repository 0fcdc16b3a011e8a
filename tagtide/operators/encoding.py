"""Encode typed rows as topic payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    nullif,
    struct,
    unix_millis,
)

from tagtide.functions.columns import alias_columns
from tagtide.functions.records import format_geo_location, format_field
from tagtide.functions.times import POST_DATE_FORMAT, format_utc
from tagtide.schemas import NO_REPLY, RECORD, RECORD_DELIMITER

_PROFILE_TEXTS = ("name", "location", "url", "description")
_PROFILE_COUNTS = ("followers_count", "friends_count", "favourites_count")


def statuses_as_records(statuses: DataFrame) -> DataFrame:
    """Flatten statuses to the record schema, retaining ``received_at``."""
    profile_fields = (*_PROFILE_TEXTS, *_PROFILE_COUNTS, "statuses_count", "created_at")
    return statuses.withColumns(
        {
            "tweet_id": col("status_id"),
            "geo_location": format_geo_location("geo"),
            "language": col("lang"),
            "in_reply_to_status_id": coalesce("in_reply_to_status_id", lit(NO_REPLY)),
            "in_reply_to_user_id": coalesce("in_reply_to_user_id", lit(NO_REPLY)),
            **{f"user_{name}": col(f"author.{name}") for name in profile_fields},
        }
    ).select("received_at", *(col(field.name).cast(field.dataType) for field in RECORD))


def record_payload() -> Column:
    """Serialize a row with the record schema as a delimited string."""
    return concat_ws(
        RECORD_DELIMITER,
        *(format_field(col(field.name), field.dataType) for field in RECORD),
    )


def status_as_post(**extra_fields: Column) -> Column:
    """Convert a status row to a struct with the JSON post schema."""
    profile_fields = (
        f"author.{name}" for name in (*_PROFILE_TEXTS, *_PROFILE_COUNTS, "lang")
    )
    return struct(
        *alias_columns(
            created_at=format_utc("created_at", POST_DATE_FORMAT),
            id="status_id",
            text="text",
            source="client",
            timestamp_ms=unix_millis("created_at").cast("string"),
            user=struct(
                col("user_id").alias("id"),
                *profile_fields,
                "retweet_count",
                "favorite_count",
            ),
            entities=struct("hashtags"),
            **extra_fields,
        )
    )


def record_as_post() -> Column:
    """Convert a decoded record to a struct with the JSON post schema. Counts that overflow 32 bits become null.

    A record's language describes the post rather than the account, so it maps to the top-level ``lang``,
    as in the feed, instead of ``user.lang``.
    """
    user_fields = alias_columns(
        id="user_id",
        **{name: f"user_{name}" for name in _PROFILE_TEXTS},
        **{name: col(f"user_{name}").try_cast("int") for name in _PROFILE_COUNTS},
        retweet_count=col("retweet_count").try_cast("int"),
        favorite_count=col("favorite_count").try_cast("int"),
    )
    return struct(
        *alias_columns(
            created_at=format_utc("created_at", POST_DATE_FORMAT),
            id="tweet_id",
            text="text",
            timestamp_ms=unix_millis("created_at").cast("string"),
            user=struct(*user_fields),
            lang="language",
            in_reply_to_status_id=nullif("in_reply_to_status_id", lit(NO_REPLY)),
            in_reply_to_user_id=nullif("in_reply_to_user_id", lit(NO_REPLY)),
        )
    )
