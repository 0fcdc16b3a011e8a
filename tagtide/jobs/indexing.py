"""Indexing jobs that convert topic messages to nested search documents and quarantine invalid messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    max_by,
    sort_array,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions.columns import alias_columns
from tagtide.functions.records import extract_post_id
from tagtide.functions.text import text_tags
from tagtide.functions.times import parse_feed_date
from tagtide.operators.decoding import decode_records, decode_timed_posts
from tagtide.operators.ranking import last_per_key
from tagtide.schemas import (
    INDEXED_POST,
    LOG_ORDER,
    LONG,
    POST,
    RECORD,
    STRING,
    TIMESTAMP,
    extend,
    struct,
)
from tagtide.sinks.search_index import (
    LOG_POSITION,
    DocumentType,
    SearchIndex,
    log_position,
)
from tagtide.sinks.tables import KeyedTable, Quarantine
from tagtide.streaming.runner import StreamOptions, start_stream
from tagtide.workspace import cached, materialize


def _to_camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)


# Map search document field names to record field names. Author fields are nested under "user".
_TOP_LEVEL_FIELDS = {
    _to_camel_case(name): name for name in RECORD.names if not name.startswith("user_")
}
_USER_FIELDS = {
    _to_camel_case(name): name for name in RECORD.names if name.startswith("user_")
}

RECORD_DOCUMENT = DocumentType(
    struct(
        **{name: RECORD[source].dataType for name, source in _TOP_LEVEL_FIELDS.items()},
        user=struct(
            **{name: RECORD[source].dataType for name, source in _USER_FIELDS.items()}
        ),
        logPosition=LOG_POSITION,
    ),
    id_field="tweetId",
)

POST_DOCUMENT = DocumentType(
    struct(
        id=LONG,
        event_time=TIMESTAMP,
        created_at=TIMESTAMP,
        text=STRING,
        source=STRING,
        user=POST["user"].dataType,
        tags=ArrayType(STRING),
        logPosition=LOG_POSITION,
    ),
    id_field="id",
)

# An index table also records each document's merge outcome and how many duplicates of its post were removed.
INDEX_TABLE_SCHEMA = extend(INDEXED_POST, outcome=STRING, copies_removed=LONG)


def to_record_documents(records: DataFrame) -> DataFrame:
    """Convert decoded delimited messages to search documents."""
    user = F.struct(*alias_columns(**_USER_FIELDS))
    return records.select(
        *alias_columns(**_TOP_LEVEL_FIELDS, user=user), log_position()
    )


def flatten_record_documents(documents: DataFrame) -> DataFrame:
    """Flatten search documents back into record fields."""
    top_level_fields = {source: name for name, source in _TOP_LEVEL_FIELDS.items()}
    user_fields = {source: f"user.{name}" for name, source in _USER_FIELDS.items()}
    return documents.select(*alias_columns(**top_level_fields, **user_fields))


def to_post_documents(posts: DataFrame) -> DataFrame:
    """Convert decoded JSON messages to search documents with parsed timestamps and sorted tags."""
    return posts.select(
        "post.id",
        "event_time",
        parse_feed_date("post.created_at").alias("created_at"),
        "post.text",
        "post.source",
        "post.user",
        sort_array(text_tags("post.text")).alias("tags"),
        log_position(),
    )


def index_records(
    messages: DataFrame,
    index: SearchIndex,
    quarantine: Quarantine,
    options: StreamOptions,
) -> StreamingQuery:
    """Index the delimited topic, one document per post."""

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        # Quarantine.screen evaluates every input column, and bad_fields would parse each number and date again.
        decoded = decode_records(batch_df).drop("bad_fields", "field_count")
        with quarantine.screen(decoded, "rejection", batch_id) as valid_records:
            index.upsert(to_record_documents(valid_records), batch_id)

    return start_stream(messages, write_batch, options)


def index_posts(
    messages: DataFrame,
    index: SearchIndex,
    quarantine: Quarantine,
    options: StreamOptions,
) -> StreamingQuery:
    """Index the JSON topic, one document per post."""
    rejection_reason = when(col("post").isNull(), "malformed").when(
        col("post.id").isNull(), "no_id"
    )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        decoded = decode_timed_posts(
            batch_df, "id", "created_at", "text", "source", "user"
        )
        with quarantine.screen(decoded, rejection_reason, batch_id) as valid_posts:
            index.upsert(to_post_documents(valid_posts), batch_id)

    return start_stream(messages, write_batch, options)


def reconcile_records(
    published: DataFrame, quarantined: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return the published and quarantined message counts and indexed fields for each post of a delimited topic."""

    def select_post_ids(messages: DataFrame, is_quarantined: bool) -> DataFrame:
        return messages.select(
            *alias_columns(
                tweet_id=extract_post_id("payload"), is_quarantined=lit(is_quarantined)
            )
        )

    # Quarantined messages without a parseable id are not attributed to any post.
    counts = alias_columns(
        published=count_if(~col("is_quarantined")),
        quarantined=count_if(col("is_quarantined") & col("tweet_id").isNotNull()),
    )
    indexed_columns = ("text", "retweet_count", "created_at", "user_id", "user_name")
    return (
        select_post_ids(published, is_quarantined=False)
        .union(select_post_ids(quarantined, is_quarantined=True))
        .groupBy("tweet_id")
        .agg(*counts)
        .filter(col("published") > 0)
        .join(flatten_record_documents(documents), "tweet_id", "left")
        .select("tweet_id", "published", "quarantined", *indexed_columns)
    )


def open_index_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open an index table with one document per post, keyed by ``tweet_id``."""
    return KeyedTable(spark, path, INDEX_TABLE_SCHEMA, ["tweet_id"])


def load_index_table(table: KeyedTable, index_export: DataFrame) -> None:
    """Load an index export into an index table, keeping the most recently indexed document for each post."""
    latest = max_by(F.struct(*INDEXED_POST.names), F.struct("indexed_at", "doc_key"))
    posts = index_export.groupBy("tweet_id").agg(
        *alias_columns(newest=latest, copies_removed=count("*") - 1)
    )
    table.upsert(
        posts.select("newest.*", lit("kept").alias("outcome"), "copies_removed")
    )


def merge_into_index_table(
    table: KeyedTable, messages: DataFrame, quarantine: Quarantine
) -> None:
    """Upsert delimited messages into an index table, writing only the documents that change.

    The most recently indexed or logged document is kept, and ties go to the incoming one. The merge is idempotent:
    replaying the same messages writes no documents and quarantines no messages.
    """
    with cached(decode_records(messages)) as records:
        quarantine.add_new(records, "rejection")
        valid_records = records.filter(col("rejection").isNull())
        incoming = materialize(
            _to_index_rows(last_per_key(valid_records, ["tweet_id"], LOG_ORDER))
        )

    document = F.struct(*INDEXED_POST.names)
    old_document = col("old")
    existing = table.read(among=incoming).select(
        "tweet_id", document.alias("old"), "outcome", "copies_removed"
    )
    is_already_merged = (col("outcome") != "kept") & document.eqNullSafe(old_document)
    audit_columns = {
        "outcome": when(old_document.isNull(), "inserted").otherwise("updated"),
        "copies_removed": zeroifnull("copies_removed"),
    }
    table.upsert(
        incoming.join(existing, "tweet_id", "left")
        .filter(
            old_document.isNull()
            | ((col("indexed_at") >= old_document["indexed_at"]) & ~is_already_merged)
        )
        .withColumns(audit_columns)
    )


def _to_index_rows(records: DataFrame) -> DataFrame:
    """Convert decoded delimited messages to the index export schema."""
    author_fields = {
        name: f"user_{name}" for name in INDEXED_POST["author"].dataType.names
    }
    derived_columns = {
        "doc_key": col("tweet_id").cast(STRING),
        "indexed_at": col("logged_at"),
        "lang": col("language"),
        "author": F.struct(*alias_columns(**author_fields)),
    }
    return records.withColumns(derived_columns).select(*INDEXED_POST.names)
