"""Stream-stream join jobs that match posts to their replies, and delimited records to their JSON posts."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, sha2, unhex, when
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions.columns import alias_columns
from tagtide.functions.times import elapsed_units, add_duration
from tagtide.operators.decoding import decode_posts, decode_valid_records
from tagtide.schemas import LONG, struct
from tagtide.sinks.tables import KeyedTable, Table
from tagtide.streaming.clock import get_last_watermark, with_shifted_event_time
from tagtide.streaming.deduplication import deduplicate
from tagtide.streaming.joins import JoinSide, join_streams, merge_salted_left_join
from tagtide.streaming.runner import BatchWriter, StreamOptions, start_stream
from tagtide.workspace import cached

PAIRING_JOIN_WINDOW = timedelta(minutes=7)
MAX_DELIVERY_DELAY = timedelta(hours=1)

REPLY_PAIR_SCHEMA = struct(
    post_id=LONG, post_user_id=LONG, reply_id=LONG, reply_user_id=LONG, delay_ms=LONG
)
COMPARISON_SCHEMA = """
    record_partition bigint, record_offset bigint, tweet_id bigint, json_partition bigint, json_offset bigint,
    same_text boolean, same_followers boolean
"""

_RECORD_KEY_COLUMNS = ["record_partition", "record_offset"]


class ReplyPairs:
    """Maintains a ``table`` of distinct post-reply pairs, for replies created up to ``within`` after the post.

    Statuses delivered within ``delay`` of their creation go through a stream-stream join, which bounds its state to
    hours regardless of the worst-case lateness. :meth:`catch_up` joins all others against the stored feed.
    Replies to ``viral_posts`` are salted across tasks, and ``thin`` is passed to :func:`deduplicate`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        within: timedelta = PAIRING_JOIN_WINDOW,
        delay: timedelta = MAX_DELIVERY_DELAY,
        viral_posts: Sequence[int] = (),
        thin: bool = True,
    ):
        self.table = KeyedTable(spark, path, REPLY_PAIR_SCHEMA, REPLY_PAIR_SCHEMA.names)
        self._within = within
        self._delay = delay
        self._viral_posts = viral_posts
        self._thin = thin

    def start(
        self, posts: DataFrame, replies: DataFrame, options: StreamOptions
    ) -> StreamingQuery:
        """Join two status streams that are ordered by ``received_at``. Either side of a pair may arrive first."""
        # An on-time status lags an earlier one by at most twice the delay, and a row exactly at the watermark is late.
        watermark = f"{int(2 * self._delay.total_seconds()) + 1} seconds"
        is_on_time = self._is_prompt()
        pairs = self._join(
            posts.filter(is_on_time), replies.filter(is_on_time), watermark
        )
        return start_stream(
            pairs,
            lambda batch_df, batch_id: self.table.upsert(batch_df.distinct(), batch_id),
            options,
        )

    def catch_up(self, statuses: DataFrame) -> None:
        """Backfill pairs for stored ``statuses`` that arrived late or have a late reply. Stop the stream first."""
        own_and_parent_ids = explode(array("status_id", "in_reply_to_status_id")).alias(
            "status_id"
        )
        affected_ids = (
            statuses.filter(~self._is_prompt()).select(own_and_parent_ids).distinct()
        )
        pairs = self._join(
            statuses.join(affected_ids, "status_id", "left_semi"), statuses
        )
        self.table.upsert(pairs.subtract(self.table.read()))

    def _is_prompt(self) -> Column:
        earliest = add_duration("created_at", -self._delay)
        latest = add_duration("created_at", self._delay)
        return col("received_at").between(earliest, latest)

    def _join(
        self, posts: DataFrame, replies: DataFrame, watermark: str | None = None
    ) -> DataFrame:
        """Join posts to replies, deduplicating both sides first so that redeliveries do not multiply rows."""

        def build_join_side(df: DataFrame, join_key: str, time_column: str) -> JoinSide:
            timed_df = with_shifted_event_time(
                df.dropna(subset=[join_key]), time_column, time_column, watermark
            )
            return JoinSide(
                deduplicate(timed_df, df.columns, self._thin), join_key, time_column
            )

        post_columns = alias_columns(
            post_id="status_id", post_user_id="user_id", posted_at="created_at"
        )
        reply_columns = alias_columns(
            reply_id="status_id", reply_user_id="user_id", replied_at="created_at"
        )
        pairs = join_streams(
            build_join_side(
                replies.select("in_reply_to_status_id", *reply_columns),
                "in_reply_to_status_id",
                "replied_at",
            ),
            build_join_side(posts.select(*post_columns), "post_id", "posted_at"),
            before=self._within,
            hot_keys=self._viral_posts,
        )
        delay_ms = elapsed_units("posted_at", "replied_at", timedelta(milliseconds=1))
        return pairs.withColumn("delay_ms", delay_ms).select(*REPLY_PAIR_SCHEMA.names)


def compare_topics(
    delimited_messages: DataFrame,
    json_messages: DataFrame,
    writer: BatchWriter,
    options: StreamOptions,
    within: timedelta = PAIRING_JOIN_WINDOW,
    watermark: str = "1 minute",
    num_salts: int = 8,
) -> StreamingQuery:
    """Left join each valid record to the JSON messages of the same post that were logged ``within`` of it.

    An unmatched record is emitted once with nulls, after the ``watermark`` on arrival time rules out a match. Each
    post's JSON messages are spread over ``num_salts`` salt buckets, and the state stores digests instead of texts.
    """
    records = with_shifted_event_time(
        _prepare_record_side(delimited_messages),
        "record_time",
        "record_time",
        watermark,
    )
    posts = with_shifted_event_time(
        _prepare_json_side(json_messages), "json_time", "json_time", watermark
    )
    sides = JoinSide(records, "tweet_id", "record_time"), JoinSide(
        posts, "id", "json_time"
    )
    pairs = join_streams(
        *sides, before=within, after=within, how="left", shares=num_salts
    )

    def compare_field(field: str) -> Column:
        is_equal = col(f"record_{field}").eqNullSafe(col(f"json_{field}"))
        return when(col("id").isNotNull(), is_equal).alias(f"same_{field}")

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            writer(merge_salted_left_join(batch_df, "json_offset", num_salts), batch_id)

    keys = (*_RECORD_KEY_COLUMNS, "tweet_id", "json_partition", "json_offset")
    return start_stream(
        pairs.select(*keys, compare_field("text"), compare_field("followers")),
        write_batch,
        options,
    )


def flush_unmatched_records(
    comparison: Table,
    query: StreamingQuery,
    delimited_messages: DataFrame,
    within: timedelta = PAIRING_JOIN_WINDOW,
) -> None:
    """After both topics end, append the unmatched records that the last watermark of ``query`` had not passed."""
    # Watermarks have millisecond precision, so move the lower bound slightly earlier.
    is_pending = col("logged_at") >= add_duration(
        get_last_watermark(query), -within - timedelta(seconds=1)
    )
    pending_records = _prepare_record_side(delimited_messages.filter(is_pending))
    comparison.append(
        pending_records.join(comparison.read(), _RECORD_KEY_COLUMNS, "left_anti").to(
            comparison.schema
        )
    )


def _prepare_record_side(delimited_messages: DataFrame) -> DataFrame:
    columns = alias_columns(
        record_partition="partition_id",
        record_offset="log_offset",
        record_time="logged_at",
        record_text=_sha256_digest("text"),
        record_followers="user_followers_count",
    )
    return decode_valid_records(delimited_messages).select("tweet_id", *columns)


def _prepare_json_side(json_messages: DataFrame) -> DataFrame:
    columns = alias_columns(
        json_partition="partition_id",
        json_offset="log_offset",
        json_time="logged_at",
        json_text=_sha256_digest("post.text"),
        json_followers="post.user.followers_count",
    )
    posts = decode_posts(json_messages, "id", "text", "user.followers_count")
    return posts.select("post.id", *columns)


def _sha256_digest(text_column: str) -> Column:
    return unhex(sha2(text_column, 256))
