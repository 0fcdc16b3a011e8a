"""Decoding, filters, aggregates and keyword tracking. The broken payloads are made up for the tests."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, to_json

from tagtide.operators import basic, encoding
from tagtide.operators.decoding import (
    decode_records,
    decode_timed_posts,
    repair_records,
    decode_valid_records,
)
from tagtide.operators.tracking import INLINE_LIMIT, Keywords
from tagtide.schemas import RECORD
from tagtide.sources.tables import read_table
from tagtide.streaming.windows import TimeWindowSpec, window_counts
from tests.helpers import (
    RECORD_TEXT,
    assert_same_rows,
    make_timestamp,
    collect_dicts,
    make_df,
    make_messages_df,
    make_post_json,
    collect_rows,
    collect_column,
)

LANGUAGE_COLUMN = "post.user.lang"
FOLLOWERS_COLUMN = "post.user.followers_count"


@pytest.fixture
def posts(spark):
    payloads = [
        make_post_json(
            1,
            make_timestamp(seconds=30.999),
            "big data with #Kelp",
            lang="en",
            followers_count=101,
        ),
        make_post_json(
            2,
            make_timestamp(1),
            "Big Data #airplane",
            lang="en-gb",
            followers_count=100,
        ),
        make_post_json(
            3,
            make_timestamp(3),
            "bonjour #ai #reef #AI",
            lang="fr",
            followers_count=0,
            description="Artificial Intelligence",
        ),
        make_post_json(4, make_timestamp(seconds=59.999), "no user"),
        '{"id":5,"text":null,"timestamp_ms":"x","user":{"lang":"en","followers_count":3000000000}}',
        "{oops",
    ]
    return decode_timed_posts(make_messages_df(spark, payloads))


def ids(df):
    return sorted(collect_column(df, "post.id"))


def test_filter_contains_matches_literal_case_sensitive_substring(posts):
    assert ids(basic.filter_contains(posts, LANGUAGE_COLUMN, "en")) == [1, 2, 5]
    assert ids(basic.filter_contains(posts, "post.text", "big data")) == [1]
    assert ids(basic.filter_contains(posts, "post.text", "b.g")) == []


def test_filter_greater_excludes_threshold(posts):
    assert ids(basic.filter_greater(posts, FOLLOWERS_COLUMN, 100)) == [1]


def test_filter_payload_searches_all_fields(posts):
    assert ids(basic.filter_payload(posts, "Artificial Intelligence")) == [3]


def test_project_accepts_expressions_and_uses_leaf_names_for_nested_fields(posts):
    assert collect_dicts(
        basic.project(posts.limit(1), LANGUAGE_COLUMN, "post.id + 1 AS next")
    ) == [{"lang": "en", "next": 2}]


def test_count_by_includes_null_group_and_supports_sorting(posts):
    assert collect_rows(basic.count_by(posts, LANGUAGE_COLUMN, sort=True)) == [
        (None, 2),
        ("en", 2),
        ("en-gb", 1),
        ("fr", 1),
    ]


def test_min_max_ignores_nulls(posts):
    assert collect_dicts(basic.min_max(posts, FOLLOWERS_COLUMN)) == [
        {"min_followers_count": 0, "max_followers_count": 101}
    ]
    assert collect_rows(basic.min_max(posts.limit(0), FOLLOWERS_COLUMN)) == [
        (None, None)
    ]


def test_union_matches_columns_by_name_and_keeps_duplicates(spark):
    dfs = [make_df(spark, [(1, 2)], "a int, b int")] * 2 + [
        make_df(spark, [(2, 1)], "b int, a int")
    ]
    assert collect_rows(basic.union_all(dfs)) == [(1, 2)] * 3


def test_window_start_is_inclusive_and_end_is_exclusive(posts):
    window_starts = {1: [-6, -3, 0], 2: [-3, 0], 3: [-3, 0, 3], 4: [-6, -3, 0]}
    expected = [
        (make_timestamp(start), make_timestamp(start + 7), post_id, 1)
        for post_id in window_starts
        for start in window_starts[post_id]
    ]
    assert_same_rows(collect_rows(window_counts(posts, ["post.id"])), expected)


def test_windows_are_tumbling_when_slide_equals_duration(posts):
    counts = window_counts(
        posts, windows=TimeWindowSpec("3 minutes", "3 minutes"), newest=F.max("post.id")
    )
    assert sorted(collect_rows(counts)) == [
        (make_timestamp(0), make_timestamp(3), 3, 4),
        (make_timestamp(3), make_timestamp(6), 1, 3),
    ]


@pytest.fixture(params=[INLINE_LIMIT, 1], ids=["inlined", "joined"])
def keywords(spark, request):
    lines = [("a.txt", "kelp, AI,\treef ,, ai"), ("b.txt", "reef\nunused")]
    return Keywords(
        make_df(spark, lines, "file_name string, line_text string"),
        inline_limit=request.param,
    )


def test_tracking_matches_whole_tags_and_keeps_each_row_once(posts, keywords):
    tracked = keywords.track(posts.union(posts), "post.text")
    assert tracked.columns == posts.columns
    assert ids(tracked) == [1, 1, 3, 3]


def test_matches_per_keyword_and_per_file(posts, keywords):
    assert sorted(
        collect_rows(keywords.per_keyword(posts, "post.text"), "post.id", "keyword")
    ) == [(1, "kelp"), (3, "ai"), (3, "reef")]
    file_matches = collect_rows(
        keywords.per_file(posts, "post.text"), "post.id", "file_name", "matched"
    )
    assert sorted(file_matches) == [
        (1, "a.txt", ["kelp"]),
        (3, "a.txt", ["ai", "reef"]),
        (3, "b.txt", ["reef"]),
    ]


def test_decode_records_casts_fields_and_treats_only_null_literal_as_null(spark):
    (record,) = collect_dicts(decode_records(make_messages_df(spark, [RECORD_TEXT])))
    assert (
        record["tweet_id"],
        record["in_reply_to_user_id"],
        record["user_description"],
        record["user_url"],
    ) == (7, -1, None, "")
    assert (record["created_at"], record["user_created_at"]) == (
        datetime(2018, 10, 10, 20, 19, 24),
        datetime(2018, 1, 1, 8),
    )


def test_malformed_records_report_rejection_reason_and_bad_fields(spark):
    replacements = [
        ("hello", "a !& b"),
        ("7 !&", "null !&"),
        ("150", "many"),
        ("hello", "hello\n"),
    ]
    payloads = [
        None,
        "",
        *(RECORD_TEXT.replace(*replacement) for replacement in replacements),
    ]
    assert collect_rows(
        decode_records(make_messages_df(spark, payloads)),
        "field_count",
        "rejection",
        "bad_fields",
        "tweet_id",
    ) == [
        (0, "too_few", None, None),
        (1, "too_few", None, None),
        (20, "too_many", None, None),
        (19, "no_id", [], None),
        (19, None, ["user_followers_count"], 7),
        (19, None, [], 7),
    ]


def test_record_encoding_round_trips(spark, data_dir):
    records = decode_valid_records(
        read_table(spark, data_dir, "delimited_messages")
    ).select(*RECORD.names)
    round_tripped = decode_records(
        records.select(encoding.record_payload().alias("payload"))
    )
    assert_same_rows(collect_rows(round_tripped, *RECORD.names), collect_rows(records))


def test_repair_restores_embedded_delimiters_in_text_and_description(spark):
    repairable = RECORD_TEXT.replace("hello", "1 !&  !& 2").replace(
        "Sam !& null", "Sam !& a !& b"
    )
    unrepairable = [
        repairable.replace("Wed Oct 10", "some day"),
        repairable.replace("150", "many"),
        repairable.replace("7 !&", "null !&"),
    ]
    repaired = repair_records(
        make_messages_df(spark, [repairable, RECORD_TEXT, None, "", *unrepairable])
    )
    assert collect_rows(
        repaired, "text", "retweet_count", "user_description", "user_location"
    ) == [("1 !&  !& 2 #ai", 3, "a !& b", "Oslo")]


def test_repair_recovers_encoded_statuses_with_embedded_delimiters(spark, sample_dir):
    records = encoding.statuses_as_records(read_table(spark, sample_dir, "statuses"))
    records_with_delimiter = records.filter(
        concat_ws("", "text", "user_description").contains(" !& ")
    )
    repaired = repair_records(
        records.select(encoding.record_payload().alias("payload"))
    )
    fields = [name for name in RECORD.names if name != "created_at"]
    assert not records_with_delimiter.isEmpty()
    assert_same_rows(
        collect_rows(repaired, *fields), collect_rows(records_with_delimiter, *fields)
    )


def test_record_migration_preserves_fields_shared_by_both_formats(spark):
    (payload,) = collect_column(
        decode_records(make_messages_df(spark, [RECORD_TEXT])),
        to_json(encoding.record_as_post()),
    )
    counts = {
        "followers_count": 150,
        "friends_count": 20,
        "favourites_count": 5,
        "retweet_count": 3,
        "favorite_count": 2,
    }
    assert json.loads(payload) == {
        "created_at": "Wed Oct 10 20:19:24 +0000 2018",
        "id": 7,
        "text": "hello #ai",
        "timestamp_ms": "1539202764000",
        "lang": "en",
        "user": {"id": 42, "name": "Sam", "location": "Oslo", "url": "", **counts},
    }
