"""Decode topic messages into typed columns. Malformed messages are retained so callers can count or store them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    get,
    lit,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tagtide.functions.columns import with_pushdown_barrier
from tagtide.functions.json_text import parse_json
from tagtide.functions.records import NULL_FIELD, parse_field
from tagtide.functions.times import event_time, parse_feed_date
from tagtide.schemas import POST, RECORD, RECORD_DELIMITER, STRING, prune_schema


def with_payload_text(messages: DataFrame) -> DataFrame:
    """Cast the binary ``payload`` to a string."""
    return messages.withColumn("payload", col("payload").cast("string"))


def decode_posts(
    messages: DataFrame, *fields: str, schema: StructType = POST
) -> DataFrame:
    """Parse the JSON payload into a ``post`` struct, which is null unless the payload is a single JSON object.

    Pass dotted paths as ``fields`` to prune the schema so the parser skips all other fields.
    """
    post = parse_json(
        col("payload").cast("string"),
        prune_schema(schema, fields) if fields else schema,
    )
    return messages.withColumn("post", with_pushdown_barrier(post))


def decode_timed_posts(messages: DataFrame, *fields: str) -> DataFrame:
    """Apply :func:`decode_posts` and add a nullable ``event_time`` column."""
    posts = (
        decode_posts(messages, *fields, "timestamp_ms")
        if fields
        else decode_posts(messages)
    )
    return posts.withColumn("event_time", event_time("post.timestamp_ms"))


def prefilter_by_phrase(messages: DataFrame, phrase: str) -> DataFrame:
    """Drop JSON messages that cannot contain ``phrase`` in any decoded field, without parsing them.

    Letters and spaces appear in a payload either literally or as Unicode escapes. The filter is skipped for
    phrases with other characters.
    """
    if not phrase.replace(" ", "").isalpha():
        return messages
    payload = col("payload").cast("string")
    return messages.filter(payload.contains(phrase) | payload.contains("\\u"))


def decode_records(messages: DataFrame) -> DataFrame:
    """Parse a delimited payload into typed columns and add validation columns.

    The format has no escaping, so an embedded delimiter shifts every subsequent field. All fields are
    therefore null unless the field count matches the record schema.

    ``field_count``  number of fields in the payload.
    ``bad_fields``   names of the numeric and date fields that failed to parse in a complete record.
    ``rejection``    rejection reason: ``too_few``, ``too_many`` or ``no_id``. Null otherwise.
    """
    field_count = coalesce(array_size("_pieces"), lit(0))
    fields = when(field_count == len(RECORD), col("_pieces"))
    rejection_reason = (
        when(field_count < len(RECORD), "too_few")
        .when(field_count > len(RECORD), "too_many")
        .when(col("tweet_id").isNull(), "no_id")
    )
    return (
        _split_payload(messages)
        .withColumns(_parse_fields(fields))
        .withColumns({"field_count": field_count, "rejection": rejection_reason})
        .drop("_pieces")
    )


def decode_valid_records(messages: DataFrame) -> DataFrame:
    """Decode delimited messages, keeping only complete records with a post id."""
    return decode_records(messages).filter(col("rejection").isNull())


def repair_records(messages: DataFrame) -> DataFrame:
    """Decode messages that have too many fields because their text or description contains the delimiter.

    The post's date marks the end of its text, and any remaining extra fields are assumed to belong to the author's
    description. A repaired record is returned only if it has an id and all its numeric and date fields parse.
    """
    text_pos, date_pos, description_pos = (
        RECORD.names.index(name) + 1
        for name in ("text", "created_at", "user_description")
    )
    extra_count = size("_pieces") - len(RECORD)
    is_date = transform(
        F.slice("_pieces", date_pos, extra_count + 1),
        lambda token: parse_feed_date(token).isNotNull(),
    )
    text_extra_count = col("_in_text")

    def join_tokens(start: Column | int, delimiter_count: Column) -> Column:
        return array(
            array_join(F.slice("_pieces", start, delimiter_count + 1), RECORD_DELIMITER)
        )

    fields = concat(
        F.slice("_pieces", 1, text_pos - 1),
        join_tokens(text_pos, text_extra_count),
        F.slice(
            "_pieces", text_extra_count + text_pos + 1, description_pos - text_pos - 1
        ),
        join_tokens(text_extra_count + description_pos, extra_count - text_extra_count),
        F.slice(
            "_pieces", extra_count + description_pos + 1, len(RECORD) - description_pos
        ),
    )
    return (
        _split_payload(messages)
        .filter(extra_count > 0)
        .withColumn(
            "_in_text",
            with_pushdown_barrier(array_position(is_date, True).cast("int") - 1),
        )
        .filter(text_extra_count >= 0)
        .withColumn("_fields", with_pushdown_barrier(fields))
        .withColumns(_parse_fields(col("_fields")))
        .filter(col("tweet_id").isNotNull() & (size("bad_fields") == 0))
        .select(*messages.columns, *RECORD.names)
    )


def _split_payload(messages: DataFrame) -> DataFrame:
    return messages.withColumn(
        "_pieces",
        with_pushdown_barrier(split(col("payload").cast("string"), RECORD_DELIMITER)),
    )


def _parse_fields(fields: Column) -> dict[str, Column]:
    """Return a typed column for each record field, plus ``bad_fields`` listing those that failed to parse."""
    values, parse_failures = {}, []
    for position, field in enumerate(RECORD):
        raw_value = get(fields, position)
        values[field.name] = parse_field(raw_value, field.dataType)
        if field.dataType != STRING:
            parse_failures.append(
                when(
                    values[field.name].isNull() & (raw_value != NULL_FIELD), field.name
                )
            )
    return values | {
        "bad_fields": when(fields.isNotNull(), array_compact(array(*parse_failures)))
    }
