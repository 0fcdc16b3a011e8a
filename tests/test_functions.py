"""The column functions, value by value. The broken JSON and dates are made up for the tests."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tagtide.functions import records, text, times
from tagtide.functions.json_text import parse_json, parse_json_objects
from tagtide.schemas import INT, LONG, POST, STRING, prune_schema, struct
from tests.helpers import make_timestamp, make_df, collect_column


@pytest.fixture
def check(spark):
    def assert_column_results(column_fn, cases, input_type="string"):
        input_df = make_df(
            spark, [(value,) for value in cases], f"given {input_type}"
        ).repartition(1)
        result_df = input_df.select("given", column_fn(F.col("given")).alias("got"))
        assert (
            dict(
                zip(
                    collect_column(result_df, "given"),
                    collect_column(result_df, "got"),
                    strict=True,
                )
            )
            == cases
        )

    return assert_column_results


def test_event_time_truncates_to_seconds_and_accepts_only_digits(check):
    invalid_inputs = [
        "",
        "x",
        "-1",
        "+1",
        " 1",
        "1\n",
        "1.0",
        "١٢",
        "15463008309990",
        None,
    ]
    check(
        times.event_time,
        {"1546300830999": make_timestamp(seconds=30), "0": datetime(1970, 1, 1)}
        | dict.fromkeys(invalid_inputs),
    )


def test_parse_feed_date_applies_fixed_offsets_and_ignores_weekday(check):
    check(
        times.parse_feed_date,
        {
            "Wed Oct 10 20:19:24 +0000 2018": datetime(2018, 10, 10, 20, 19, 24),
            "Sun Oct 10 20:19:24 -0330 2018": datetime(2018, 10, 10, 23, 49, 24),
            "Sun Jul 01 00:00:00 PST 2018": datetime(2018, 7, 1, 8),
            "Tue Jan 01 00:00:00 CEST 2019": datetime(2018, 12, 31, 22),
            "Sat Feb 29 00:00:00 UTC 2020": datetime(2020, 2, 29),
            "Fri Feb 29 00:00:00 UTC 2019": None,
            "Tue Jan 01 24:00:00 UTC 2019": None,
            "Tue Jan 01 00:00:00 EST 2019": None,
            "Tue Jan 01 00:00:00 +9999 2019": None,
            "Tue Jan 01 00:00:00 UTC 2019\n": None,
            "": None,
            None: None,
        },
    )


def test_display_dates_use_calendar_year_and_utc(check):
    cases = {
        datetime(2018, 12, 31, 1, 2, 3): "December 31 2018, 01:02:03.000",
        datetime(2019, 3, 10, 2, 30): "March 10 2019, 02:30:00.000",
        None: None,
    }
    check(
        lambda ts: times.format_utc(ts, times.DISPLAY_DATE_FORMAT), cases, "timestamp"
    )


def test_periods_and_dates_use_utc_before_and_after_epoch(check):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999)
    check(
        times.utc_date,
        {
            make_timestamp(): date(2019, 1, 1),
            before_epoch: date(1969, 12, 31),
            None: None,
        },
        "timestamp",
    )
    check(
        lambda ts: times.period_start(ts, times.HOUR),
        {
            make_timestamp(59.9): make_timestamp(),
            before_epoch: datetime(1969, 12, 31, 23),
        },
        "timestamp",
    )


def test_adding_one_day_adds_24_hours_across_dst_transition(check):
    check(
        lambda ts: times.add_duration(ts, timedelta(days=1)),
        {datetime(2019, 3, 10): datetime(2019, 3, 11)},
        "timestamp",
    )


def test_hashtags_are_fully_matched_deduplicated_and_lowercased(check):
    check(
        text.text_tags,
        {
            "#AI, #airplane #ai": ["ai", "airplane"],
            "a#b##c # d": ["b", "c"],
            "#डेटा #データ_9! #é #x²": ["डेटा", "データ_9", "é", "x"],
            "#ΟΔΟΣ": ["οδος"],
            None: [],
        },
    )


def test_words_exclude_hashtags_urls_and_mentions(check):
    check(
        text.words,
        {
            "See https://x.example/a#b, @ann: Café#Tag_1 2": ["see", "café", "2"],
            None: [],
        },
    )


def test_extracts_client_name(check):
    cases = {
        '<a href="x"> A &amp; B </a>': "A &amp; B",
        "<a></a>": "",
        " web ": "web",
        "a>b": "a>b",
        ">a>\nb<": "a>\nb",
        None: None,
    }
    check(text.client_name, cases)


def test_extracts_base_language(check):
    check(
        text.base_language,
        {"en-GB": "en", " EN ": "en", "-x": "und", "": "und", None: "und"},
    )


def test_parse_json_requires_exactly_one_object(check):
    trailing_content = [
        '{"id":1} x',
        '{"id":1}{"id":2}',
        '{"id":1},{"id":2}',
        '{"id":1},"x":2',
        '{"id":1}}',
        '{"id":1}]',
    ]
    malformed = [
        '{"id":1',
        '{"id":1,}',
        "{'id':1}",
        '{"x":NaN}',
        '{"x":"a\nb"}',
        '{"user":{"n":tru},"id":2}',
        '{"id":01}',
    ]
    non_objects = ['[{"id":1}]', "null", "1", '"a"', "", None]
    schema = struct(id=LONG, user=struct(n=INT))
    valid_cases = {
        ' {"id":1}\n': (1, None),
        "{}": (None, None),
        '{"id":1,"id":2,"ID":3}': (2, None),
    }
    check(
        lambda col: parse_json(col, schema),
        valid_cases | dict.fromkeys(trailing_content + malformed + non_objects),
    )


def test_parse_json_rejects_envelope_injection(check):
    injection_payloads = [
        '{"id":1}],"closed":true}',
        '{"id":1}],"x":[2',
        '{"id":1}],"body":[{"id":2}',
    ]
    check(
        lambda col: parse_json(col, struct(id=LONG)), dict.fromkeys(injection_payloads)
    )


def test_type_mismatch_nulls_only_affected_field(check):
    schema = struct(id=LONG, text=STRING, user=struct(n=INT, lang=STRING))
    cases = {
        '{"id":"1","text":12,"user":{"n":2147483648,"lang":"en"}}': (
            None,
            "12",
            (None, "en"),
        ),
        '{"user":[{"n":1}],"id":1.0,"text":true}': (None, "true", None),
        '{"user":{"n":{"n":1},"lang":[1]},"id":9223372036854775807}': (
            2**63 - 1,
            None,
            (None, "[1]"),
        ),
    }
    check(lambda col: parse_json(col, schema), cases)


def test_parse_json_objects_rejects_arrays_with_non_object_elements(check):
    cases = {
        '[{"id":1},{"id":"x"}]': [(1,), (None,)],
        " []": [],
        '{"id":1}': [(1,)],
        '[{"id":1},2]': [None],
        "[null]": [None],
    }
    check(
        lambda col: parse_json_objects(col, struct(id=LONG)),
        cases | {'[{"id":1}] x': [None], '[[{"id":1}]]': [None]},
    )


def test_parse_field_accepts_only_valid_longs(check):
    invalid_inputs = ["null", "", "+1", " 1", "1.0", "1e3", str(2**63)]
    check(
        lambda col: records.parse_field(col, LONG),
        {"-007": -7, str(-(2**63)): -(2**63)} | dict.fromkeys(invalid_inputs),
    )


def test_coordinates_round_trip_without_scientific_notation(check):
    point_type = "struct<latitude double, longitude double>"
    format_cases = {
        (12.5, -3.0): "GeoLocation{latitude=12.5, longitude=-3.0}",
        (
            0.0001,
            0.1 + 0.2,
        ): "GeoLocation{latitude=0.0001, longitude=0.30000000000000004}",
    }
    check(
        records.format_geo_location,
        format_cases | {(None, 1.0): None, None: None},
        point_type,
    )
    check(
        records.parse_geo_location,
        {value: key for key, value in format_cases.items()}
        | {"GeoLocation{latitude=1.0}": (None, None)},
    )


def test_prune_schema_selects_nested_fields():
    assert prune_schema(POST, ["id", "user.lang", "user.id"]) == struct(
        id=LONG, user=struct(lang=STRING, id=LONG)
    )
    assert prune_schema(POST, ["user.lang", "user"])["user"] == POST["user"]
    with pytest.raises(KeyError):
        prune_schema(POST, ["user.age"])
