"""Cases of the reports that their SQL statements cannot express. The odd payloads are made up for the tests."""

from datetime import date
from itertools import combinations

from tagtide.operators.tracking import Keywords
from tagtide.reports import authors
from tagtide.reports.dashboard import aggregate_geo_grid
from tagtide.reports.keywords import estimate_audience_overlap
from tagtide.reports.messages import flatten_posts, hashtag_entities, phrase_hits
from tagtide.reports.schema_drift import detect_schema_drift
from tests.helpers import (
    RECORD_TEXT,
    make_timestamp,
    make_df,
    make_messages_df,
    get_physical_plan,
    collect_rows,
    collect_column,
)


def test_schema_drift_uses_last_value_of_duplicate_json_key(spark):
    payload = r"""{"id":"1","user":{"a":1},"\u0069d":-2.5e3,"user":{"id":[],"id":null,"q\"\\":"{"},"ID":true,"":{}}"""
    drift_df = detect_schema_drift(
        make_messages_df(
            spark, [payload, payload, payload + "x", '{"user":"{\\"a\\":1}"}']
        )
    )
    assert sorted(
        collect_rows(drift_df, "field_path", "json_type", "declared", "messages")
    ) == [
        ("", "object", False, 2),
        ("ID", "boolean", False, 2),
        ("id", "number", True, 2),
        ("user", "object", True, 2),
        ("user", "string", True, 1),
        ("user.id", "null", True, 2),
        ('user.q"\\', "string", False, 2),
    ]


def test_schema_drift_handles_large_string_with_many_escapes(spark):
    payload = '{"text":"' + r"a\"\n" * 300_000 + '"}'
    assert collect_rows(
        detect_schema_drift(make_messages_df(spark, [payload])),
        "field_path",
        "json_type",
    ) == [("text", "string")]


def test_phrase_matching_is_literal_and_ignores_only_ascii_case(spark):
    payloads = [
        '{"text":"KELP (A.B)"}',
        '{"text":"\u212aelp (a.b)"}',
        '{"text":"kelp axb"}',
    ]
    assert collect_rows(
        phrase_hits(make_messages_df(spark, payloads), ["kelp (a.b)"]),
        "text_hits",
        "any_case_hits",
    ) == [(0, 1)]


def test_rolling_distinct_authors_includes_appended_sketches_of_late_posts(spark):
    def build_sketches(*rows):
        return authors.daily_author_sketches(
            make_df(spark, rows, "lang string, created_at timestamp, user_id bigint")
        )

    sketches_df = build_sketches(
        (None, make_timestamp(0), 1), (None, make_timestamp(1440), 2)
    ).union(build_sketches((None, make_timestamp(5), 1), (None, make_timestamp(9), 3)))
    assert sorted(
        collect_rows(authors.rolling_distinct_authors(sketches_df).drop("lang"))
    ) == [
        (date(2019, 1, 1), 2, 2, 2),
        (date(2019, 1, 2), 1, 3, 3),
    ]


def test_malformed_hashtag_entity_does_not_drop_other_entities(spark):
    entities = (
        r'{"text":"ok","indices":[1,2]}, {"text":"a","text":"b"}, "pl\"ain", 7, {"text":5,"indices":[null,"2",3,4]},'
        r'"{\"text\":\"quoted\"}", {"text":["s"],"indices":{}}'
    )
    hashtags_df = hashtag_entities(
        make_messages_df(spark, [f'{{"entities":{{"hashtags":[{entities}]}}}}'])
    )
    assert collect_rows(
        hashtags_df, "tag_position", "hashtag", "index_from", "index_to"
    ) == [
        (0, "ok", 1, 2),
        (1, "b", None, None),
        (2, 'pl"ain', None, None),
        (4, "5", 3, 4),
        (5, '{"text":"quoted"}', None, None),
        (6, '["s"]', None, None),
    ]


def test_number_in_string_field_preserves_its_value(spark):
    payloads = [
        f'{{"text":{number}}}' for number in ("12", "12345678901234567890123", "1.50")
    ]
    posts_df = flatten_posts(make_messages_df(spark, payloads)).orderBy("log_offset")
    assert collect_column(posts_df, "text") == ["12", "12345678901234567890123", "1.5"]


def test_geo_grid_assigns_cells_without_floating_point_rounding(spark):
    underflow_digits = "0" * 400 + "1"
    latitudes = [
        "12.99999999999999999",
        "90.00000000000000001",
        "90.000",
        f"-0.{underflow_digits}",
        f"0.{underflow_digits}",
        "-0.0",
        "-7.0",
    ]
    records = [
        f"{i}{RECORD_TEXT}".replace(
            "null", f"GeoLocation{{latitude={latitude}, longitude=0}}", 1
        )
        for i, latitude in enumerate(latitudes)
    ]
    assert sorted(
        collect_rows(
            aggregate_geo_grid(make_messages_df(spark, records)), "cell_lat", "posts"
        )
    ) == [(cell, 1) for cell in (-7, -1, 0, 12, 90)]


def test_audience_overlap_generates_each_pair_once_after_final_shuffle(spark):
    names = [f"k{i:02}" for i in range(14)]
    keywords = Keywords(
        make_df(
            spark, [("file", ",".join(names))], "file_name string, line_text string"
        )
    )
    posts = [
        (user_id, f"#{name}")
        for i, name in enumerate(names)
        for user_id in range(i, i + 3)
    ]
    overlap_df = estimate_audience_overlap(
        make_df(spark, posts, "user_id bigint, text string"), keywords, block_size=3
    )
    expected = [
        (names[a], names[b], 3, 3, max(3 - b + a, 0))
        for a, b in combinations(range(14), 2)
    ]
    assert sorted(collect_rows(overlap_df)) == expected
    plan = get_physical_plan(overlap_df)
    assert plan.index("Generate inline") < plan.index("Exchange")
