"""Tests that the indexers avoid redundant work and account for every message."""

import json

from pyspark.sql.functions import struct

from tagtide.jobs import indexing
from tagtide.operators.decoding import decode_timed_posts, decode_valid_records
from tagtide.schemas import MESSAGE
from tagtide.session import temporary_settings
from tagtide.sinks.search_index import BulkFileIndex
from tagtide.sinks.tables import Quarantine
from tagtide.sources.topics import FolderTopic
from tests.helpers import (
    RECORD_TEXT,
    assert_same_rows,
    make_timestamp,
    make_df,
    make_messages_df,
    get_physical_plan,
    make_post_json,
    publish,
    collect_rows,
)


class SpyIndex(BulkFileIndex):
    """An index that stores the physical plan of the last upserted DataFrame in ``plan``."""

    def upsert(self, documents, batch=None):
        self.plan = get_physical_plan(documents)
        super().upsert(documents, batch)


def run_indexer(spark, tmp_path, options, indexer, document_type, payloads):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    index = SpyIndex(spark, str(tmp_path / "index"), document_type)
    quarantine = Quarantine(spark, str(tmp_path / "bad"))
    publish(topic, payloads)
    with temporary_settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        indexer(topic.read_stream(), index, quarantine, options).awaitTermination()
    return index, quarantine


def test_record_indexer_parses_each_date_once(spark, tmp_path, options):
    # The malformed records are synthetic.
    bad_count_record = RECORD_TEXT.replace(" !& 3 !& ", " !& many !& ")
    payloads = [
        RECORD_TEXT,
        RECORD_TEXT,
        bad_count_record,
        f"x{RECORD_TEXT}",
        f"{RECORD_TEXT} !& more",
        "",
        None,
    ]
    index, quarantine = run_indexer(
        spark,
        tmp_path,
        options,
        indexing.index_records,
        indexing.RECORD_DOCUMENT,
        payloads,
    )
    assert collect_rows(index.read(), "tweetId", "favoriteCount", "retweetCount") == [
        (7, 2, None)
    ]
    assert_same_rows(
        collect_rows(quarantine.read(), "log_offset", "reason"),
        [(3, "no_id"), (4, "too_many"), (5, "too_few"), (6, "too_few")],
    )
    assert index.plan.count("gettimestamp(") == 2


def test_reconciliation_handles_duplicate_and_null_ids_with_one_join(spark):
    # The truncated records are synthetic.
    malformed = ["7 !& cut", "8 !& cut", "8 !& cut", "", None]
    published = make_messages_df(
        spark, [RECORD_TEXT, RECORD_TEXT, f"1{RECORD_TEXT}", *malformed]
    )
    quarantined = make_messages_df(spark, [*malformed, "9 !& never published"])
    documents = indexing.to_record_documents(
        decode_valid_records(make_messages_df(spark, [RECORD_TEXT, f"2{RECORD_TEXT}"]))
    )

    reconciled = indexing.reconcile_records(published, quarantined, documents)
    assert_same_rows(
        collect_rows(reconciled, "tweet_id", "published", "quarantined", "user_name"),
        [(7, 3, 1, "Sam"), (8, 2, 2, None), (17, 1, 0, None), (None, 2, 0, None)],
    )
    assert get_physical_plan(reconciled).count("Join") == 1


def test_post_indexer_prunes_entities_but_detects_malformed_json_in_them(
    spark, tmp_path, options
):
    # The mistyped and malformed payloads are synthetic.
    valid_payloads = [
        '{"id":1,"text":"old","user":{"location":"Oslo"}}',
        *['{"id":1,"entities":{"hashtags":[{"text":"a"}]}}'] * 2,
        '{"entities":[5],"id":2,"text":"#b #A","user":{"id":"x","location":"Oslo"}}',
    ]
    invalid_payloads = [
        '{"id":3,"entities":{"hashtags":[,]}}',
        r'{"id":4,"entities":{"hashtags":["\q"]}}',
        "",
        None,
        "{}",
    ]
    index, quarantine = run_indexer(
        spark,
        tmp_path,
        options,
        indexing.index_posts,
        indexing.POST_DOCUMENT,
        valid_payloads + invalid_payloads,
    )
    assert_same_rows(
        collect_rows(index.read(), "id", "text", "user.location", "tags"),
        [(1, None, None, []), (2, "#b #A", "Oslo", ["a", "b"])],
    )
    assert_same_rows(
        collect_rows(quarantine.read(), "log_offset", "reason"),
        list(enumerate(["malformed"] * 4 + ["no_id"], 4)),
    )
    assert "entities" not in index.plan


def test_index_scan_filters_action_lines_and_prunes_unused_columns(spark, tmp_path):
    index = BulkFileIndex(spark, str(tmp_path), indexing.POST_DOCUMENT)
    index.upsert(
        indexing.to_post_documents(
            decode_timed_posts(make_messages_df(spark, [make_post_json(1, text="a")]))
        )
    )
    texts = index.read().select("text")
    assert collect_rows(texts) == [("a",)]
    assert "PushedFilters: [IsNull(index)]" in get_physical_plan(texts)
    assert "ReadSchema: struct<text:string,index:" in get_physical_plan(texts)


def test_index_round_trips_edge_case_texts_and_timestamps(spark, tmp_path):
    index = BulkFileIndex(spark, str(tmp_path), indexing.POST_DOCUMENT)
    assert index.read().isEmpty()

    # The texts and dates are synthetic.
    texts = [None, "", '\n{"index":{"_id":"1"}}\r\n', "\x00\u2028\ufeff\U0001f30a\\"]
    dates = [
        None,
        "Sat Jan 01 00:00:00 JST 0000",
        "Sun Oct 10 12:00:00 UTC 1582",
        "Fri Dec 31 23:59:59 PST 9999",
    ]
    posts = ({"id": i, "text": texts[i], "created_at": dates[i]} for i in range(4))
    messages = make_df(
        spark,
        [
            (0, 0, make_timestamp(seconds=0.123456), json.dumps(post).encode())
            for post in posts
        ],
        MESSAGE,
    )
    documents = indexing.to_post_documents(decode_timed_posts(messages))
    row_as_string = struct(*documents.columns).cast("string")
    for _ in range(2):
        index.upsert(documents)
        assert index.read().schema == indexing.POST_DOCUMENT.schema
        assert_same_rows(
            collect_rows(index.read(), row_as_string),
            collect_rows(documents, row_as_string),
        )
