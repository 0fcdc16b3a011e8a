"""Micro-batch streaming tests: watermarks, restarts and results that must not depend on batch boundaries."""

import random
import re
from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, floor, lit, spark_partition_id, unix_seconds

from tagtide.jobs import (
    authors,
    consumers,
    monitors,
    pairing,
    silences,
    trends,
    windowed,
)
from tagtide.operators.skew import salt
from tagtide.operators.tracking import Keywords
from tagtide.plans import sql
from tagtide.schemas import MESSAGE, STATUS
from tagtide.sinks.tables import KeyedTable, Table
from tagtide.sources.replay import Replay, run_replay, with_replay_options
from tagtide.sources.tables import read_table
from tagtide.sources.topics import FolderTopic
from tagtide.streaming.clock import fail_on_late_rows
from tagtide.streaming.deduplication import drop_local_duplicates
from tagtide.streaming.joins import JoinSide, join_streams
from tagtide.streaming.metrics import flag_slowdowns
from tagtide.streaming.runner import LIVE_TRIGGER_INTERVAL, start_sink, start_stream
from tests.helpers import (
    RECORD_TEXT,
    assert_same_rows,
    make_timestamp,
    make_df,
    make_messages_df,
    make_post_json,
    publish,
    collect_rows,
    run_sql,
    collect_column,
)


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic")).create()


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def late_replay(spark):
    """Replay four batches: two posts, a half-hour event-time jump, a duplicate, and a post behind the watermark."""
    posts = [(1, 0.5), (2, 1.5), (3, 30), (4, 30.5), (3, 30), (5, 0.7)]
    messages_df = make_messages_df(
        spark,
        [
            make_post_json(post_id, make_timestamp(minutes), lang="en")
            for post_id, minutes in posts
        ],
    )
    return Replay(messages_df, lit([0, 0, 1, 2, 2, 3])[col("log_offset")])


@pytest.fixture
def scrambled_replay(spark, awkward_dir):
    """Replay the edge-case JSON topic in four batches assigned independently of timestamps."""
    return Replay(
        read_table(spark, awkward_dir, "json_messages"), salt("log_offset", salts=4)
    )


def compute_expected_rows(plan, data_dir):
    return run_sql(data_dir, sql.load_statement(plan))[1]


def state_rows(query):
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


@pytest.mark.parametrize(
    ("mode", "last_counts", "open_windows"),
    [
        ("complete", {-6: 2, -3: 3, 0: 3, 24: 3, 27: 3, 30: 3}, 6),
        ("append", {-6: 1, -3: 2, 0: 2}, 3),
        ("update", {-6: 1, -3: 2, 0: 2, 24: 3, 27: 3, 30: 3}, 3),
    ],
)
def test_output_modes_and_late_messages(
    late_replay, options, mode, last_counts, open_windows
):
    emitted_rows = []
    counts_df = windowed.language_windows(late_replay.stream()).select(
        "window_start", "count"
    )
    query = start_stream(
        counts_df,
        lambda batch_df, batch_id: emitted_rows.extend(collect_rows(batch_df)),
        with_replay_options(options),
        mode,
    )
    run_replay(query, late_replay)
    assert dict(emitted_rows) == {
        make_timestamp(start): count for start, count in last_counts.items()
    }
    assert len(emitted_rows) == {"complete": 21, "append": 3, "update": 9}[mode]
    assert state_rows(query) == open_windows


def test_bounded_deduplication_evicts_expired_state(spark, late_replay, options, out):
    table = Table(spark, out, "id bigint")
    query = start_stream(
        consumers.recent_unique_posts(late_replay.stream()),
        table.append,
        with_replay_options(options),
    )
    run_replay(query, late_replay)
    assert sorted(collect_column(table.read(), "id")) == [1, 2, 3, 4]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_deduplication_state_persists_across_restarts(spark, topic, options, out):
    table = Table(spark, out, "id bigint")
    for post_ids, expected_input_count in [([1, 1, 2], 3), ([2, 3], 2), ([], 0)]:
        if post_ids:
            publish(topic, [make_post_json(post_id) for post_id in post_ids])
        query = start_stream(
            consumers.unique_posts(topic.read_stream()), table.append, options
        )
        query.awaitTermination()
        assert (
            sum(progress.numInputRows for progress in query.recentProgress)
            == expected_input_count
        )
    assert sorted(collect_column(table.read(), "id")) == [1, 2, 3]


def test_retried_stateful_batch_is_not_double_counted(spark, topic, options, out):
    profiles_df = authors.newest_profiles(topic.read_stream())
    table = KeyedTable(spark, out, profiles_df.schema, ["user_id"])

    def write_and_fail(batch_df, batch_id):
        table.upsert(batch_df, batch_id)
        raise OSError("made up for the test")

    publish(topic, [make_post_json(1, make_timestamp(5), id=9, name="new")])
    with pytest.raises(StreamingQueryException):
        start_stream(profiles_df, write_and_fail, options, "update").awaitTermination()
    publish(topic, [make_post_json(2, make_timestamp(1), id=9, name="old")])
    start_stream(profiles_df, table.upsert, options, "update").awaitTermination()
    assert collect_rows(table.read(), "name", "first_seen", "messages") == [
        ("new", make_timestamp(1), 2)
    ]


def test_batch_from_new_checkpoint_is_not_treated_as_retry(spark, topic, options, out):
    table = Table(spark, out, "log_offset bigint")
    publish(topic, ["a"])
    for checkpoint in ("one", "two"):
        start_stream(
            topic.read_stream(),
            table.append,
            replace(options, checkpoint=f"{options.checkpoint}/{checkpoint}"),
        ).awaitTermination()
    assert table.read().count() == 2


def test_start_stream_leaves_session_config_unchanged(spark, topic, options):
    original_conf = spark.conf.getAll
    start_stream(
        topic.read_stream(),
        lambda batch_df, batch_id: None,
        replace(options, idle_batches=False),
    ).awaitTermination()
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    ("plan", "transform", "keys", "finish"),
    [
        ("upsert_author_profiles", authors.newest_profiles, ["user_id"], None),
        (
            "flood_alerts_stream",
            authors.flood_alerts,
            ["window_start", "user_id"],
            None,
        ),
        (
            "author_sessions_stream",
            authors.activity_slots,
            ["user_id", "slot"],
            authors.sessions,
        ),
        (
            "count_by_followers",
            consumers.messages_per_follower_count,
            ["followers_count"],
            None,
        ),
        (
            "unique_language_windows_restart",
            windowed.unique_language_windows,
            ["window_start", "lang"],
            None,
        ),
    ],
)
def test_upserted_results_are_independent_of_batch_boundaries(
    spark, scrambled_replay, awkward_dir, options, out, plan, transform, keys, finish
):
    result_df = transform(scrambled_replay.stream())
    table = KeyedTable(spark, out, result_df.schema, keys)
    run_replay(
        start_stream(result_df, table.upsert, with_replay_options(options), "update"),
        scrambled_replay,
    )
    assert_same_rows(
        collect_rows(finish(table.read()) if finish else table.read()),
        compute_expected_rows(plan, awkward_dir),
    )


def test_keyword_list_above_inline_limit_is_joined_to_stream(
    spark, scrambled_replay, awkward_dir, options, out
):
    keywords = Keywords(read_table(spark, awkward_dir, "keyword_lines"), inline_limit=1)
    counts_df = windowed.count_keyword_windows(scrambled_replay.stream(), keywords)
    table = Table(spark, out, counts_df.schema)
    run_replay(
        start_stream(
            counts_df, table.replace, with_replay_options(options), "complete"
        ),
        scrambled_replay,
    )
    assert_same_rows(
        collect_rows(table.read()),
        compute_expected_rows("keyword_windows_stream", awkward_dir),
    )


def test_leaderboard_is_independent_of_batch_boundaries(
    spark, scrambled_replay, awkward_dir, options, out
):
    leaderboard = trends.Leaderboard(spark, out, size=3)
    run_replay(
        leaderboard.start(scrambled_replay.stream(), with_replay_options(options)),
        scrambled_replay,
    )
    assert_same_rows(
        collect_rows(leaderboard.table.read()),
        [
            row
            for row in compute_expected_rows("top_hashtags_stream", awkward_dir)
            if row[1] <= 3
        ],
    )


def test_silence_detection_is_independent_of_batch_order(
    spark, scrambled_replay, awkward_dir, options, out
):
    detector = silences.SilenceDetector(spark, out)
    run_replay(
        start_stream(
            scrambled_replay.stream(), detector.write, with_replay_options(options)
        ),
        scrambled_replay,
    )
    assert_same_rows(
        collect_rows(detector.read()),
        compute_expected_rows("topic_silences_stream", awkward_dir),
    )


def test_slowdown_requires_long_duration_and_low_throughput(spark):
    batch_metrics = [(100, 10.0), (110, 9.0), (900, 10.0), (100, 0.1), (900, 1.0)]
    rows = [
        ("query", batch_id, *metrics) for batch_id, metrics in enumerate(batch_metrics)
    ]
    progress_df = make_df(
        spark,
        rows,
        "query_id string, batch_id int, batch_ms int, rows_per_second double",
    )
    assert collect_column(
        flag_slowdowns(progress_df).filter("slowed_down"), "batch_id"
    ) == [4]


def test_heavy_hitters_summary_stays_within_size_and_error_bounds(spark, out):
    rng = random.Random(5)
    heavy_hitters = trends.HashtagHeavyHitters(spark, out, counters=20)
    exact_counts = Counter()
    for batch_id in range(5):
        tags = (
            ["steady"] * 25
            + [f"burst{batch_id}"] * 60
            + [f"rare{rng.randrange(40) + 30 * batch_id}" for _ in range(150)]
        )
        exact_counts.update(tags)
        heavy_hitters.add(
            make_df(spark, [(tag,) for tag in tags], "tag string"), f"batch{batch_id}"
        )
    summary = collect_rows(heavy_hitters.summary.read())
    assert len(summary) <= 20
    assert all(
        total == exact_counts.total()
        and 0 <= exact_counts[tag] - estimate <= total / 20
        for tag, estimate, total in summary
    )
    assert "steady" in collect_column(heavy_hitters.frequent(0.1), "tag")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_stream_join_matches_exactly_the_rows_within_time_bounds(
    spark, options, out, how
):
    rng = random.Random(2)
    before = timedelta(minutes=2)
    after = timedelta(minutes=7)
    left_rows, right_rows = (
        [
            (row_id, rng.choice([1, 1, 2, 3, None]), make_timestamp(rng.randrange(200)))
            for row_id in range(150)
        ]
        + [(-1, 9, make_timestamp(999))]
        for _ in range(2)
    )
    replays, join_sides = [], []
    for side, rows in (("left", left_rows), ("right", right_rows)):
        df = make_df(spark, rows, f"{side}_no int, {side}_key int, {side}_at timestamp")
        replays.append(Replay(df, floor(unix_seconds(f"{side}_at") / 3600)))
        join_sides.append(
            JoinSide(
                replays[-1].stream().withWatermark(f"{side}_at", "1 minute"),
                f"{side}_key",
                f"{side}_at",
            )
        )

    joined_table = Table(spark, out, "left_no int, right_no int")
    query = start_stream(
        join_streams(*join_sides, before, after, how, hot_keys=[1]),
        joined_table.append,
        with_replay_options(options),
    )
    run_replay(query, *replays, flush=True)

    expected = []
    for left_id, left_key, left_time in left_rows:
        matched_ids = [
            right_id
            for right_id, right_key, right_time in right_rows
            if left_key is not None
            and right_key == left_key
            and -before <= right_time - left_time <= after
        ]
        expected += [
            (left_id, right_id) for right_id in matched_ids or [None] * (how == "left")
        ]
    assert_same_rows(collect_rows(joined_table.read()), expected)
    assert state_rows(query) <= 3


def test_deduplication_keeps_one_state_row_per_id_and_drops_hot_key_duplicates_before_shuffle(
    topic, options
):
    publish(topic, [make_post_json(i % 50 if i % 3 else 0) for i in range(3000)])
    query = start_stream(
        consumers.unique_posts(topic.read_stream()),
        lambda batch_df, batch_id: batch_df.count(),
        options,
    )
    query.awaitTermination()
    assert [
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ] == [50]

    batch_sizes = []
    options = replace(options, checkpoint=f"{options.checkpoint}-thinned")
    deduplicated_df = drop_local_duplicates(topic.read_stream(), ["payload"])
    query = start_stream(
        deduplicated_df,
        lambda batch_df, batch_id: batch_sizes.append(batch_df.count()),
        options,
    )
    query.awaitTermination()
    assert (batch_sizes, query.lastProgress.stateOperators) == ([50], [])


def test_resent_ids_are_deduplicated_across_restarts_until_state_expires(
    spark, topic, options, out
):
    table = Table(spark, out, "id bigint, logged_at timestamp")
    for post_id, minute in [(1, 0), (1, 5), (2, 60), (1, 61)]:
        topic.publish(
            make_df(
                spark,
                [(make_timestamp(minute), f'{{"id":{post_id}}}')],
                "logged_at timestamp, payload string",
            )
        )
        start_stream(
            consumers.posts_without_resends(topic.read_stream()), table.append, options
        ).awaitTermination()
    assert sorted(collect_rows(table.read())) == [
        (1, make_timestamp(0)),
        (1, make_timestamp(61)),
        (2, make_timestamp(60)),
    ]


@pytest.mark.parametrize(
    "entries",
    [[], ["tide"] * 2000, ["tide"] * 2001, ["tide", "x" * 1001]],
    ids=["none", "2000", "2001", "long"],
)
def test_batch_and_streaming_keyword_matches_agree_for_any_list_size(
    spark, topic, options, entries
):
    publish(topic, ["#Tide and #tide", "#reef", None])
    keywords = Keywords(
        make_df(
            spark, [("sea", ",".join(entries))], "file_name string, line_text string"
        )
    )

    def match_keywords(df):
        df = df.select(col("payload").cast("string").alias("text"))
        return (
            keywords.track(df, "text")
            .unionByName(keywords.per_keyword(df, "text"), allowMissingColumns=True)
            .unionByName(keywords.per_file(df, "text"), allowMissingColumns=True)
            .drop("text")
        )

    streamed_rows = []
    stream_df = match_keywords(topic.read_stream())
    start_stream(
        stream_df,
        lambda batch_df, batch_id: streamed_rows.extend(collect_rows(batch_df)),
        options,
    ).awaitTermination()
    for actual in (streamed_rows, collect_rows(match_keywords(topic.read()))):
        assert_same_rows(
            actual,
            [(None, None, None), ("tide", None, None), (None, "sea", ["tide"])]
            * bool(entries),
        )


def test_reply_at_epoch_is_joined_then_evicted_from_state(spark, options, out):
    epoch = datetime(1970, 1, 1)
    statuses = [
        {
            "status_id": status_id,
            "user_id": 1,
            "in_reply_to_status_id": parent_id,
            "created_at": time,
            "received_at": time,
        }
        for status_id, (parent_id, time) in enumerate(
            [(None, epoch), (0, epoch), (9, make_timestamp(0)), (9, make_timestamp(1))]
        )
    ]
    replay = Replay(make_df(spark, statuses, STATUS), col("status_id"))
    reply_pairs = pairing.ReplyPairs(spark, out)
    query = reply_pairs.start(
        replay.stream(), replay.stream(), with_replay_options(options)
    )
    run_replay(query, replay)
    assert collect_rows(reply_pairs.table.read()) == [(0, 1, 1, 1, 0)]
    assert sorted(
        operator.numRowsRemoved for operator in query.lastProgress.stateOperators
    ) == [1, 2, 3]


def test_compare_topics_matches_at_epoch_and_spreads_hot_key_across_partitions(
    spark, options
):
    epoch = datetime(1970, 1, 1)
    record_replay = Replay(
        make_df(spark, [(0, 0, epoch, RECORD_TEXT.encode())], MESSAGE), lit(0)
    )
    duplicates = [
        (0, offset, epoch, make_post_json(7, text="hello #ai").encode())
        for offset in range(400)
    ]
    post_replay = Replay(make_df(spark, duplicates, MESSAGE), lit(0))
    emitted_rows = []

    def collect_batch(batch_df, batch_id):
        emitted_rows.extend(collect_rows(batch_df, "same_text", spark_partition_id()))

    options = replace(with_replay_options(options), state_partitions=8)
    run_replay(
        pairing.compare_topics(
            record_replay.stream(), post_replay.stream(), collect_batch, options
        ),
        record_replay,
        post_replay,
    )
    assert [same_text for same_text, _ in emitted_rows] == [True] * 400
    assert max(Counter(emitted_rows).values()) < 200


def test_fail_on_late_rows_raises_when_rows_are_dropped(late_replay, options):
    deduplicated_df = consumers.recent_unique_posts(late_replay.stream())
    query = start_stream(
        deduplicated_df,
        lambda batch_df, batch_id: batch_df.count(),
        with_replay_options(options),
    )
    with pytest.raises(RuntimeError, match="1 rows came too late"):
        run_replay(query, late_replay, after_batch=fail_on_late_rows)


def test_in_order_batch_does_not_rewrite_earlier_silences(spark, out):
    detector = silences.SilenceDetector(spark, out)
    for batch_id, minutes in enumerate([range(0, 300, 10), [], [310, 311]]):
        detector.write(
            make_df(
                spark,
                [(make_timestamp(minute),) for minute in minutes],
                "logged_at timestamp",
            ),
            str(batch_id),
        )
    silences_table = Table(
        spark, f"{out}/silences", "silence_start timestamp, silence_end timestamp"
    )
    latest_commit_df = silences_table.read_commits(
        silences_table.live_commits(limit=1)
    ).drop("commit")
    assert_same_rows(
        collect_rows(latest_commit_df),
        [(make_timestamp(290), make_timestamp(310)), (make_timestamp(311), None)],
    )
    assert detector.read().count() == 30


def test_tail_prints_new_messages_from_two_topics_every_three_seconds(
    spark, tmp_path, options, capsys
):
    first, second = (
        FolderTopic(spark, str(tmp_path / name)).create()
        for name in ("first", "second")
    )
    publish(first, ["before the start"])
    query = monitors.tail(
        spark,
        [first.path, second.path],
        replace(options, interval=LIVE_TRIGGER_INTERVAL),
        "watchers",
    )
    try:
        query.processAllAvailable()
        for i, topic in enumerate([first, second, first]):
            publish(topic, [f"message {i}"])
            # Wait twice: the first call can return after a directory listing that began before the message arrived.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()

    printed_messages = re.findall(
        r'"topic":"(\w+)".*"payload":"(.*)"', capsys.readouterr().out
    )
    assert printed_messages == [
        ("first", "message 0"),
        ("second", "message 1"),
        ("first", "message 2"),
    ]
    trigger_times = [
        datetime.fromisoformat(progress.timestamp).timestamp()
        for progress in query.recentProgress
        if progress.numInputRows
    ]
    assert len(trigger_times) >= 3 and all(
        trigger_time % 3 < 1 for trigger_time in trigger_times[-3:]
    )


def test_dump_writes_each_record_once_across_restarts(spark, topic, options, out):
    for payloads in (["a\r\nb", None], ["", "c\n"], []):
        publish(topic, payloads)
        monitors.dump_records([topic], out, options).awaitTermination()
    assert sorted(collect_column(monitors.read_dump(spark, out), "line")) == [
        "",
        "",
        "a\r",
        "b",
        "c",
        "null",
    ]


def test_builtin_console_sink_supports_complete_output_mode(topic, options):
    publish(topic, [make_post_json(1, lang="en")])
    query = start_sink(
        windowed.language_windows(topic.read_stream()),
        "console",
        options,
        "complete",
        numRows=1,
    )
    query.awaitTermination()
    assert query.lastProgress.sink.numOutputRows == 3
