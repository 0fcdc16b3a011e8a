"""Streaming subcommands. Each handler starts its queries from parsed arguments; its docstring is its help text."""

from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tagtide.jobs import (
    archive,
    authors,
    consumers,
    flows,
    indexing,
    monitors,
    pairing,
    producers,
    silences,
    trends,
    windowed,
)
from tagtide.jobs.raw_archive import RawArchive
from tagtide.jobs.windowed import LANGUAGE_WINDOW_SCHEMA, LANGUAGE_WINDOW_KEY
from tagtide.operators.basic import union_all
from tagtide.schemas import STATUS
from tagtide.sinks.console import Console, TableConsole
from tagtide.sinks.search_index import open_index
from tagtide.sinks.tables import KeyedTable, Quarantine, Table
from tagtide.sources.tables import stream_files
from tagtide.sources.text_files import read_capture_lines, read_keyword_files
from tagtide.sources.topics import EARLIEST, LATEST, StartPosition, Topic, open_topic
from tagtide.streaming.runner import BatchWriter, StreamOptions, start_stream
from tagtide.streaming.windows import TimeWindowSpec

CONSOLE = "console"


class ConsumerSpec(NamedTuple):
    """The transform, output mode and upsert keys for a JSON topic consumer."""

    transform: Callable[[DataFrame], DataFrame]
    mode: str = "append"
    keys: Sequence[str] = ()


CONSUMERS = {
    "english-posts": ConsumerSpec(consumers.posts_by_user_language),
    "big-data-texts": ConsumerSpec(consumers.texts_with_phrase),
    "followers-over-100": ConsumerSpec(consumers.followers_above),
    "unique-posts": ConsumerSpec(consumers.unique_posts),
    "recent-unique-posts": ConsumerSpec(consumers.recent_unique_posts),
    "posts-without-resends": ConsumerSpec(consumers.posts_without_resends),
    "count-by-language": ConsumerSpec(consumers.messages_per_language, "complete"),
    "followers-min-max": ConsumerSpec(consumers.follower_extremes, "complete"),
    "count-by-followers": ConsumerSpec(
        consumers.messages_per_follower_count, "update", ["followers_count"]
    ),
    "unique-language-windows": ConsumerSpec(
        windowed.unique_language_windows, "update", LANGUAGE_WINDOW_KEY
    ),
    "author-windows": ConsumerSpec(
        windowed.author_windows, "update", LANGUAGE_WINDOW_KEY
    ),
    "client-windows": ConsumerSpec(
        windowed.client_windows, "update", ["window_start", "client"]
    ),
    "influential-windows": ConsumerSpec(
        windowed.influential_windows, "update", ["window_start"]
    ),
    "author-profiles": ConsumerSpec(authors.newest_profiles, "update", ["user_id"]),
    "author-activity": ConsumerSpec(
        authors.activity_slots, "update", ["user_id", "slot"]
    ),
    "flood-alerts": ConsumerSpec(
        authors.flood_alerts, "update", ["window_start", "user_id"]
    ),
}

STATUS_PRODUCERS = {
    "json": producers.publish_posts,
    "delimited": producers.publish_records,
    "routed": producers.route_posts,
}
INDEXERS = {
    "json": (indexing.index_posts, indexing.POST_DOCUMENT),
    "delimited": (indexing.index_records, indexing.RECORD_DOCUMENT),
}
MONITORS = {"batches": monitors.BatchMetrics, "silences": silences.SilenceDetector}
TRENDS = {"hourly": trends.Leaderboard, "overall": trends.HashtagHeavyHitters}


def publish(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Publish posts from the feed that contain a tracked hashtag."""
    if args.format == "raw":
        producer = producers.publish_raw_posts
        feed = read_capture_lines(spark, args.feed, streaming=True)
    else:
        producer = STATUS_PRODUCERS[args.format]
        feed = _read_status_stream(spark, args)
    return producer(
        feed,
        read_keyword_files(spark, args.keywords),
        _create_target_topic(spark, args),
        _options(args),
    )


def migrate(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Republish a delimited topic as JSON."""
    quarantine = Quarantine(spark, args.quarantine)
    return producers.migrate_records(
        _read_message_stream(spark, args),
        _create_target_topic(spark, args),
        quarantine,
        _options(args),
    )


def language_windows(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Count a JSON topic's posts by user language in sliding event-time windows."""
    window_spec = TimeWindowSpec(args.window, args.slide)
    counts = windowed.language_windows(
        _read_message_stream(spark, args), window_spec, args.watermark, observed=True
    )
    return _start_sink_stream(counts, args, args.mode, LANGUAGE_WINDOW_KEY)


def keyword_windows(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Count a JSON topic's posts by tracked keyword in sliding event-time windows."""
    keywords = read_keyword_files(spark, args.keywords)
    window_spec = TimeWindowSpec(args.window, args.slide)
    counts = windowed.count_keyword_windows(
        _read_message_stream(spark, args), keywords, window_spec, args.watermark
    )
    return _start_sink_stream(counts, args, args.mode, ["window_start", "keyword"])


def consume(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Filter, count or deduplicate a JSON topic."""
    transform, mode, keys = CONSUMERS[args.consumer]
    return _start_sink_stream(
        transform(_read_message_stream(spark, args)), args, mode, keys
    )


def unite(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Union the posts from a JSON topic and a delimited topic."""
    posts = consumers.union_json_and_delimited_posts(
        _read_message_stream(spark, args),
        _read_message_stream(spark, args, args.delimited),
    )
    return _start_sink_stream(posts, args)


def compare(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Find posts in a delimited topic that are missing or different in a JSON topic."""
    streams = _read_message_stream(spark, args, args.delimited), _read_message_stream(
        spark, args
    )
    write_batch = _build_sink_writer(
        spark, args, StructType.fromDDL(pairing.COMPARISON_SCHEMA)
    )
    return pairing.compare_topics(*streams, write_batch, _options(args))


def reply_pairs(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Join the feed's posts to their quick replies. Late-arriving pairs are backfilled on each startup."""
    delay = timedelta(minutes=args.delay_minutes)
    pairs = pairing.ReplyPairs(
        spark, args.output, delay=delay, viral_posts=args.viral_posts
    )
    pairs.catch_up(
        spark.read.schema(STATUS).parquet(args.feed, recursiveFileLookup=True)
    )
    return pairs.start(
        _read_status_stream(spark, args),
        _read_status_stream(spark, args),
        _options(args),
    )


def monitor(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Read a JSON topic as multiple streams, dump raw messages containing a watched phrase, and store all posts."""
    streams = _open_source_topic(spark, args).read_streams(
        args.streams, _resolve_starting_offsets(args), args.checkpoint
    )
    phrase_monitor = monitors.PhraseMonitor(spark, args.output, Console(), args.phrases)
    return start_stream(union_all(streams), phrase_monitor.write, _options(args))


def tail(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Print incoming messages from one or more topics."""
    return monitors.tail(
        spark,
        args.topics,
        _options(args),
        args.group,
        _resolve_starting_offsets(args),
        args.contains,
    )


def dump(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Write every raw message from one or more topics to plain-text files."""
    return monitors.dump_records(
        _open_source_topics(spark, args),
        args.output,
        _options(args),
        _resolve_starting_offsets(args),
    )


def archive_raw(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Archive raw messages from one or more topics, partitioned by topic and day."""
    messages = monitors.subscribe(
        _open_source_topics(spark, args),
        args.checkpoint,
        _resolve_starting_offsets(args),
    )
    return start_stream(messages, RawArchive(spark, args.output).write, _options(args))


def watch(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain a table of per-batch quality metrics or inactivity gaps for a JSON topic."""
    return MONITORS[args.subject](spark, args.output).start(
        _read_message_stream(spark, args), _options(args)
    )


def top_hashtags(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain a table of the most frequent hashtags in a JSON topic."""
    return TRENDS[args.span](spark, args.output).start(
        _read_message_stream(spark, args), _options(args)
    )


def index(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Index a topic for search, with one document per post."""
    indexer, document_type = INDEXERS[args.format]
    search_index = open_index(spark, args.index, document_type)
    return indexer(
        _read_message_stream(spark, args),
        search_index,
        Quarantine(spark, args.quarantine),
        _options(args),
    )


def archive_topic(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Archive a JSON topic partitioned by event day, and quarantine invalid messages."""
    return start_stream(
        _read_message_stream(spark, args),
        archive.TopicArchive(spark, args.output).write,
        _options(args),
    )


def replay(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Replay a JSON topic from a given position, storing its posts and the offsets to resume from."""
    consumer_log = archive.ConsumerLog(spark, args.output)
    starting_offsets = (
        consumer_log.offsets.read() if args.resume else _resolve_starting_offsets(args)
    )
    return start_stream(
        _open_source_topic(spark, args).read_stream(starting_offsets, args.checkpoint),
        consumer_log.write,
        _options(args),
    )


def language_flow(spark: SparkSession, args: Namespace) -> flows.Flow:
    """Publish tracked statuses to a JSON topic, and count its posts by language and window."""
    keywords = read_keyword_files(spark, args.keywords)
    write_batch = _build_sink_writer(
        spark, args, StructType.fromDDL(LANGUAGE_WINDOW_SCHEMA), "complete"
    )
    return flows.start_language_count_flow(
        _read_status_stream(spark, args),
        keywords,
        _create_target_topic(spark, args),
        write_batch,
        _options(args),
    )


def index_flow(spark: SparkSession, args: Namespace) -> flows.Flow:
    """Publish tracked statuses as delimited records, and index that topic."""
    return flows.start_indexing_flow(
        _read_status_stream(spark, args),
        read_keyword_files(spark, args.keywords),
        _create_target_topic(spark, args),
        open_index(spark, args.index, indexing.RECORD_DOCUMENT),
        Quarantine(spark, args.quarantine),
        _options(args),
    )


def _options(args: Namespace) -> StreamOptions:
    return StreamOptions(
        args.checkpoint,
        None if args.once else args.interval,
        count_state=bool(args.progress),
    )


def _resolve_starting_offsets(args: Namespace) -> StartPosition:
    return args.start or (EARLIEST if args.once else LATEST)


def _read_status_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return stream_files(spark, args.feed, STATUS)


def _open_source_topic(
    spark: SparkSession, args: Namespace, topic_uri: str | None = None
) -> Topic:
    return open_topic(
        spark, topic_uri or args.source, group=args.group, partitions=args.partitions
    )


def _open_source_topics(spark: SparkSession, args: Namespace) -> list[Topic]:
    return [_open_source_topic(spark, args, topic_uri) for topic_uri in args.topics]


def _read_message_stream(
    spark: SparkSession, args: Namespace, topic_uri: str | None = None
) -> DataFrame:
    return _open_source_topic(spark, args, topic_uri).read_stream(
        _resolve_starting_offsets(args), args.checkpoint
    )


def _create_target_topic(spark: SparkSession, args: Namespace) -> Topic:
    return open_topic(
        spark, args.topic, batch_size=args.batch_size, linger_ms=args.linger_ms
    ).create()


def _build_sink_writer(
    spark: SparkSession,
    args: Namespace,
    schema: StructType,
    mode: str = "append",
    keys: Sequence[str] = (),
) -> BatchWriter:
    if args.sink == CONSOLE:
        desc_sort_cols = [
            desc(name) for name in ("window_start", "count") if name in schema.names
        ]
        return TableConsole(
            [*desc_sort_cols, *schema.names], args.rows, not args.full_cells
        ).write
    if mode == "update":
        return KeyedTable(spark, args.sink, schema, keys).upsert
    table = Table(spark, args.sink, schema)
    return table.replace if mode == "complete" else table.append


def _start_sink_stream(
    df: DataFrame, args: Namespace, mode: str = "append", keys: Sequence[str] = ()
) -> StreamingQuery:
    write_batch = _build_sink_writer(df.sparkSession, args, df.schema, mode, keys)
    return start_stream(df, write_batch, _options(args), mode)
