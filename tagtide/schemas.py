"""Explicit schemas for messages, posts and records. The library does not use schema inference."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend(schema: StructType, /, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with ``fields`` appended."""
    return StructType(schema.fields + struct(**fields).fields)


def prune_schema(schema: StructType, paths: Iterable[str]) -> StructType:
    """Prune ``schema`` to the fields selected by dotted ``paths``, such as ``user.lang``."""
    subpaths_by_field: dict[str, list[str]] = {}
    for path in paths:
        name, _, subpath = path.partition(".")
        subpaths_by_field.setdefault(name, []).append(subpath)
    return struct(
        **{
            name: (
                schema[name].dataType
                if "" in subpaths
                else prune_schema(schema[name].dataType, subpaths)
            )
            for name, subpaths in subpaths_by_field.items()
        }
    )


# A topic message, uniquely identified by partition and offset.
MESSAGE = struct(
    partition_id=LONG, log_offset=LONG, logged_at=TIMESTAMP, payload=BinaryType()
)
MESSAGE_KEY = ("partition_id", "log_offset")

# Sort key that defines the arrival order of a topic's messages.
LOG_ORDER = ("logged_at", "partition_id", "log_offset")

# A rejected message and its rejection reason.
QUARANTINED = extend(MESSAGE, reason=STRING)

# A JSON post, with the field names and types that consumers of the JSON topic expect.
POST = struct(
    created_at=STRING,
    id=LONG,
    text=STRING,
    source=STRING,
    timestamp_ms=STRING,
    user=struct(
        id=LONG,
        name=STRING,
        location=STRING,
        url=STRING,
        description=STRING,
        followers_count=INT,
        friends_count=INT,
        favourites_count=INT,
        lang=STRING,
        reply_count=INT,
        retweet_count=INT,
        favorite_count=INT,
    ),
    entities=struct(hashtags=ArrayType(STRING)),
)

# Most payloads have the engagement counts at the top level, whereas POST nests them under user.
POST_WITH_ENGAGEMENT = extend(
    POST, reply_count=INT, retweet_count=INT, favorite_count=INT
)

# The delimited wire format: the field delimiter and the fields in serialization order.
RECORD_DELIMITER = " !& "
RECORD = struct(
    tweet_id=LONG,
    text=STRING,
    favorite_count=LONG,
    retweet_count=LONG,
    geo_location=STRING,
    language=STRING,
    created_at=TIMESTAMP,
    in_reply_to_status_id=LONG,
    in_reply_to_user_id=LONG,
    user_id=LONG,
    user_name=STRING,
    user_description=STRING,
    user_url=STRING,
    user_location=STRING,
    user_followers_count=LONG,
    user_friends_count=LONG,
    user_favourites_count=LONG,
    user_statuses_count=LONG,
    user_created_at=TIMESTAMP,
)

# Sentinel for the reply ids in records and search documents when a post is not a reply.
NO_REPLY = -1


def _profile_schema(count_type: DataType) -> StructType:
    return struct(
        name=STRING,
        description=STRING,
        url=STRING,
        location=STRING,
        followers_count=count_type,
        friends_count=count_type,
        favourites_count=count_type,
        statuses_count=count_type,
        created_at=TIMESTAMP,
    )


# A single delivery of a post from the unfiltered feed.
STATUS = struct(
    status_id=LONG,
    received_at=TIMESTAMP,
    created_at=TIMESTAMP,
    user_id=LONG,
    text=STRING,
    hashtags=ArrayType(STRING),
    lang=STRING,
    client=STRING,
    favorite_count=INT,
    retweet_count=INT,
    in_reply_to_status_id=LONG,
    in_reply_to_user_id=LONG,
    geo=struct(latitude=DOUBLE, longitude=DOUBLE),
    place=struct(name=STRING, country_code=STRING),
    author=extend(_profile_schema(INT), lang=STRING),
)

# A feed control message: delete, scrub_geo, limit or stall.
NOTICE = struct(
    connection_id=LONG,
    received_at=TIMESTAMP,
    kind=STRING,
    user_id=LONG,
    status_id=LONG,
    withheld_total=LONG,
    percent_full=INT,
)

# A document in a search index export.
INDEXED_POST = struct(
    doc_key=STRING,
    indexed_at=TIMESTAMP,
    tweet_id=LONG,
    text=STRING,
    favorite_count=LONG,
    retweet_count=LONG,
    geo_location=STRING,
    lang=STRING,
    created_at=TIMESTAMP,
    in_reply_to_status_id=LONG,
    in_reply_to_user_id=LONG,
    user_id=LONG,
    author=_profile_schema(LONG),
)

# A line of a text file, stored as a table row.
FILE_LINE = struct(file_name=STRING, line_no=LONG, line_text=STRING)

# Whether an account is known to be a bot (1) or not (0).
ACCOUNT_LABEL = struct(user_id=LONG, automated=INT)
