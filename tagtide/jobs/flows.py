"""End-to-end flows that start a producer together with the consumer of its topic.

With a trigger interval, the two run concurrently. Otherwise the consumer starts once the producer has drained the feed.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tagtide.jobs import indexing, producers, windowed
from tagtide.operators.tracking import Keywords
from tagtide.sinks.search_index import SearchIndex
from tagtide.sinks.tables import Quarantine
from tagtide.sources.topics import Topic
from tagtide.streaming.runner import BatchWriter, StreamOptions, start_stream

_StreamStarter = Callable[[StreamOptions], StreamingQuery]


class Flow(NamedTuple):
    """The producer and consumer queries of a flow."""

    producer: StreamingQuery
    consumer: StreamingQuery


def start_language_count_flow(
    statuses: DataFrame,
    keywords: Keywords,
    topic: Topic,
    writer: BatchWriter,
    options: StreamOptions,
) -> Flow:
    """Publish tracked statuses as JSON, and pass all windowed language counts to ``writer`` after each batch."""
    counts = windowed.language_windows(topic.create().read_stream())
    start_producer = partial(producers.publish_posts, statuses, keywords, topic)
    return _start_flow(
        start_producer, partial(start_stream, counts, writer, mode="complete"), options
    )


def start_indexing_flow(
    statuses: DataFrame,
    keywords: Keywords,
    topic: Topic,
    index: SearchIndex,
    quarantine: Quarantine,
    options: StreamOptions,
) -> Flow:
    """Publish tracked statuses as delimited records, and index the topic."""
    start_producer = partial(producers.publish_records, statuses, keywords, topic)
    return _start_flow(
        start_producer,
        partial(
            indexing.index_records, topic.create().read_stream(), index, quarantine
        ),
        options,
    )


def _start_flow(
    start_producer: _StreamStarter,
    start_consumer: _StreamStarter,
    options: StreamOptions,
) -> Flow:
    producer = start_producer(
        replace(options, checkpoint=f"{options.checkpoint}/producer")
    )
    if not options.interval:
        producer.awaitTermination()
    return Flow(
        producer,
        start_consumer(replace(options, checkpoint=f"{options.checkpoint}/consumer")),
    )
