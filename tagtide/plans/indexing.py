"""Plans that build the search index from topics, maintain it and query it."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit

from tagtide.functions.columns import alias_columns
from tagtide.jobs import flows, indexing
from tagtide.jobs.monitors import WATCHED_PHRASES
from tagtide.jobs.notices import apply_notices
from tagtide.plans.run import Run
from tagtide.reports.search import search_posts
from tagtide.sinks.rewritable import RewritableTable
from tagtide.sinks.search_index import BulkFileIndex
from tagtide.sources.tables import read_keywords, read_notices, scan_table

_log = logging.getLogger(__name__)


def index_delimited_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the search index from the delimited topic and return its flattened documents."""
    run = Run(spark, data_dir, "index_delimited_stream", ["delimited_messages"])
    index = BulkFileIndex(spark, run.path("index"), indexing.RECORD_DOCUMENT)
    indexing.index_records(
        run.stream(), index, run.quarantine(), run.options()
    ).awaitTermination()
    return indexing.flatten_record_documents(index.read())


def index_json_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the search index from the JSON topic and return its flattened documents."""
    run = Run(spark, data_dir, "index_json_stream")
    index = BulkFileIndex(spark, run.path("index"), indexing.POST_DOCUMENT)
    indexing.index_posts(
        run.stream(), index, run.quarantine(), run.options()
    ).awaitTermination()
    user_columns = alias_columns(
        user_id="user.id",
        user_name="user.name",
        user_lang="user.lang",
        followers_count="user.followers_count",
    )
    return index.read().select(
        "id",
        "event_time",
        "created_at",
        "text",
        "source",
        *user_columns,
        array_join("tags", ",").alias("tags"),
    )


def feed_to_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the delimited pipeline end to end: publish and index tracked statuses, then reconcile each post."""
    run = Run(spark, data_dir, "feed_to_search_index", ["statuses"])
    topic = run.new_topic()
    quarantine = run.quarantine()
    index = BulkFileIndex(spark, run.path("index"), indexing.RECORD_DOCUMENT)
    flow = flows.start_indexing_flow(
        run.stream(), run.keyword_files(), topic, index, quarantine, run.options()
    )
    flow.consumer.awaitTermination()
    return indexing.reconcile_records(topic.read(), quarantine.read(), index.read())


def merge_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delimited topic into the existing index and remove duplicate documents."""
    run = Run(
        spark, data_dir, "merge_search_index", ["delimited_messages", "indexed_posts"]
    )
    index = indexing.open_index_table(spark, run.path("index"))
    indexing.load_index_table(index, run.table("indexed_posts"))
    indexing.merge_into_index_table(
        index, run.table("delimited_messages"), run.quarantine()
    )
    document_columns = (
        "text",
        "favorite_count",
        "retweet_count",
        "created_at",
        "user_id",
        "author.followers_count",
    )
    return index.read().select(
        "tweet_id", "outcome", "indexed_at", *document_columns, "copies_removed"
    )


def purge_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply deletion and location-scrub notices to every indexed copy of the affected posts."""
    run = Run(spark, data_dir, "purge_search_index", ["indexed_posts"])
    documents = run.table().withColumn("scrubbed", lit(False))
    index = RewritableTable(spark, run.path("index"), documents.schema)
    index.append(documents)
    superseded = apply_notices(
        index, read_notices(spark, data_dir), "tweet_id", ["geo_location"]
    )
    _log.info("withdrawn data remains only in: %s", superseded)
    document_columns = (
        "doc_key",
        "indexed_at",
        "tweet_id",
        "user_id",
        "text",
        "geo_location",
    )
    return index.read().select(
        *document_columns, col("author.location").alias("user_location"), "scrubbed"
    )


def search_indexed_posts(
    spark: SparkSession,
    data_dir: str,
    phrases: Sequence[str] = WATCHED_PHRASES,
    hits: int = 10,
) -> DataFrame:
    """Return the most relevant indexed posts for each watched phrase and tracked keyword."""
    phrase_terms = spark.tvf.explode(lit([phrase.lower() for phrase in phrases]))
    search_terms = phrase_terms.union(read_keywords(spark, data_dir).distinct()).toDF(
        "search_text"
    )
    return search_posts(
        scan_table(spark, data_dir, "indexed_posts"), search_terms, hits
    )
