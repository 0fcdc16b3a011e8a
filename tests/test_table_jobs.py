"""Tests for the side effects and idempotency of the table jobs."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tagtide.jobs import archive, indexing, monitors, windowed
from tagtide.jobs.notices import apply_notices
from tagtide.jobs.raw_archive import RawArchive
from tagtide.plans import sql
from tagtide.schemas import MESSAGE, POST
from tagtide.session import temporary_settings
from tagtide.sinks.console import Console
from tagtide.sinks.rewritable import RewritableTable
from tagtide.sinks.tables import KeyedTable, Quarantine, Table
from tagtide.sources.tables import read_keywords, read_table
from tagtide.sources.topics import FolderTopic
from tagtide.streaming.runner import start_stream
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
    run_sql,
    collect_column,
)


@pytest.fixture
def table(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


def assert_idempotent(run_job, read_result):
    run_job()
    first_run_rows = collect_rows(read_result())
    run_job()
    assert_same_rows(collect_rows(read_result()), first_run_rows)


def read_latest_commit(spark, path):
    index_table = Table(spark, str(path), indexing.INDEX_TABLE_SCHEMA)
    return index_table.read_commits(index_table.live_commits(limit=1))


def test_merge_writes_only_changed_rows_and_quarantines_invalid_messages_once(
    spark, tmp_path, table, awkward_dir
):
    index = indexing.open_index_table(spark, str(tmp_path / "index"))
    quarantine = Quarantine(spark, str(tmp_path / "bad"))
    indexing.load_index_table(index, table("indexed_posts"))
    assert_idempotent(
        lambda: indexing.merge_into_index_table(
            index, table("delimited_messages"), quarantine
        ),
        index.read,
    )
    assert read_latest_commit(spark, tmp_path / "index").isEmpty()
    validation_errors = run_sql(
        awkward_dir, sql.load_statement("validate_delimited_records")
    )[1]
    expected_rejects = [
        (partition, offset, reason)
        for partition, offset, _, reason, _ in validation_errors
        if reason != "bad_value"
    ]
    assert_same_rows(
        collect_rows(quarantine.read(), "partition_id", "log_offset", "reason"),
        expected_rejects,
    )

    indexing.merge_into_index_table(
        index, make_messages_df(spark, [f"900{RECORD_TEXT}"]), quarantine
    )
    assert collect_rows(
        read_latest_commit(spark, tmp_path / "index"), "tweet_id", "outcome"
    ) == [(9007, "inserted")]


def test_backfill_is_idempotent(spark, tmp_path, table, awkward_dir):
    posts_table = Table(spark, str(tmp_path), archive.UNIQUE_POST_SCHEMA)
    archive.insert_deduplicated_posts(posts_table, table("json_messages"))
    assert_idempotent(
        lambda: archive.backfill(
            posts_table, table("feed_lines"), read_keywords(spark, awkward_dir)
        ),
        posts_table.read,
    )


def notices(spark, *rows):
    return make_df(spark, rows, "kind string, user_id bigint, status_id bigint")


def test_apply_notices_rewrites_only_affected_files_and_is_idempotent(spark, tmp_path):
    schema = "post bigint, user_id bigint, spot string, scrubbed boolean"
    posts_table = RewritableTable(spark, str(tmp_path / "with blank"), schema)
    for rows in (
        [(1, 7, "a"), (2, 7, "b"), (2, 7, "c")],
        [(3, 8, "d"), (4, 8, "e")],
        [(5, None, "f")],
    ):
        posts_table.append(
            make_df(spark, [(*row, False) for row in rows], schema).coalesce(1)
        )
    *affected_files, unaffected_file = posts_table.live_files()
    notices_df = notices(
        spark,
        ("delete", 0, 2),
        ("scrub_geo", 8, 3),
        ("scrub_geo", None, 9),
        ("Delete", 0, 5),
    )

    superseded_paths = apply_notices(posts_table, notices_df, "post", ["spot"])
    live_files = posts_table.live_files()
    assert superseded_paths == [f"{posts_table.path}/{name}" for name in affected_files]
    assert unaffected_file in live_files
    assert_same_rows(
        collect_rows(
            spark.read.parquet(*(f"{posts_table.path}/{name}" for name in live_files))
        ),
        [
            (1, 7, "a", False),
            (3, 8, None, True),
            (4, 8, "e", False),
            (5, None, "f", False),
        ],
    )
    apply_notices(posts_table, notices_df, "post", ["spot"])
    assert posts_table.live_files() == live_files


def test_archive_maintenance_rewrites_only_affected_days(spark, tmp_path):
    raw_archive = RawArchive(spark, str(tmp_path))
    # This synthetic record ends with an invalid UTF-8 byte.
    scrubbed_payload = RECORD_TEXT.encode() + b"\xff"
    geotagged_payload = scrubbed_payload.replace(
        b"null", b"GeoLocation{latitude=1.0, longitude=2.0}", 1
    )
    batches = [
        (-1, [b"expired"]),
        (0, [geotagged_payload, b'{"id":9}', b"9 !& cut"]),
        (1, [b"a"]),
        (1, [None]),
        (2, [b"alone"]),
    ]
    for day, payloads in batches:
        messages_df = make_df(
            spark,
            [(0, 0, make_timestamp(day * 1440), payload) for payload in payloads],
            MESSAGE,
        )
        raw_archive.write(messages_df.withColumn("topic", lit("posts")).coalesce(1))
    unaffected_file = raw_archive.table.live_files()[-1]
    notices_df = notices(spark, ("delete", 0, 9), ("scrub_geo", 42, 7))

    report_df = (
        raw_archive.maintain(notices_df, make_timestamp().date())
        .orderBy("log_day")
        .drop("topic", "log_day")
    )
    assert collect_rows(report_df) == [
        (1, 1, 0, 0),
        (3, 1, 1, 1),
        (2, 2, 2, 1),
        (1, 1, 1, 1),
    ]
    assert_same_rows(
        collect_rows(raw_archive.table.read(), "payload"),
        [(scrubbed_payload,), (b"a",), (None,), (b"alone",)],
    )
    live_files = raw_archive.table.live_files()
    assert unaffected_file in live_files
    raw_archive.maintain(notices_df, make_timestamp().date())
    assert raw_archive.table.live_files() == live_files


def archive_payloads(raw_archive, payloads, logged_at=make_timestamp(), topic="posts"):
    """Archive one file of messages that all have the same partition and offset."""
    messages_df = make_df(
        raw_archive.table.spark,
        [(0, 0, logged_at, payload) for payload in payloads],
        MESSAGE,
    )
    raw_archive.write(
        messages_df.withColumn("topic", lit(topic).cast("string")).coalesce(1)
    )


def test_archive_maintenance_does_not_decode_messages_during_rewrite(
    spark, tmp_path, monkeypatch
):
    raw_archive = RawArchive(spark, str(tmp_path))
    plans = []
    archive_payloads(
        raw_archive, [make_post_json(post_id).encode() for post_id in (8, 9)]
    )
    monkeypatch.setattr(
        raw_archive.table,
        "rewrite",
        lambda file_names, df: plans.append(get_physical_plan(df)),
    )
    raw_archive.maintain(notices(spark, ("delete", 0, 9)), make_timestamp().date())
    (plan,) = plans
    assert "from_json" not in plan and "post_id" not in plan
    # Expect two shuffles: one to bin-pack the file list and one to repartition the messages.
    assert plan.count("Exchange hashpartitioning") == 2


def test_archive_maintenance_handles_nulls_duplicates_and_malformed_payloads(
    spark, tmp_path
):
    raw_archive = RawArchive(spark, str(tmp_path))
    notices_df = notices(
        spark,
        *[("delete", 0, 9)] * 2,
        ("delete", 0, None),
        ("scrub_geo", 42, 9),
        ("scrub_geo", None, 99),
        (None, 0, 8),
    )
    assert raw_archive.maintain(notices_df, make_timestamp().date()).isEmpty()

    # The malformed and truncated payloads are synthetic.
    scrubbed_payload = RECORD_TEXT.encode()
    deleted_payload = b' \n{"id":9}'
    geotagged_payload = scrubbed_payload.replace(
        b"null", b"GeoLocation{latitude=1.0, longitude=2.0}", 1
    )
    unaffected_payloads = [
        None,
        None,
        b"",
        b"{}",
        b'{"id":8}',
        b'{"id":9',
        b'[{"id":9}]',
        b"x" + geotagged_payload,
        geotagged_payload + b" !& more",
    ]
    for _ in range(2):
        archive_payloads(
            raw_archive,
            [
                deleted_payload,
                geotagged_payload,
                *unaffected_payloads,
                deleted_payload,
                geotagged_payload,
                b"9",
                b"9" + geotagged_payload[1:],
            ],
        )
    archive_payloads(raw_archive, [deleted_payload], logged_at=None)
    archive_payloads(raw_archive, [deleted_payload], topic=None)

    report_df = raw_archive.maintain(notices_df, make_timestamp().date())
    assert_same_rows(
        collect_rows(report_df),
        [
            ("posts", make_timestamp().date(), 30, 2, 22, 1),
            ("posts", None, 1, 1, 0, 0),
            (None, make_timestamp().date(), 1, 1, 0, 0),
        ],
    )
    expected_payloads = [
        *unaffected_payloads,
        scrubbed_payload,
        scrubbed_payload,
        deleted_payload,
    ] * 2
    assert_same_rows(
        collect_rows(raw_archive.table.read(), "payload"),
        [(payload,) for payload in expected_payloads],
    )


def test_archive_maintenance_deletes_correct_rows_from_files_split_across_tasks(
    spark, tmp_path
):
    raw_archive = RawArchive(spark, str(tmp_path), file_bytes=20_000)
    settings = {
        "parquet.block.size": "1024",
        "spark.sql.files.maxPartitionBytes": "4k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        for start_id in range(0, 1500, 500):
            archive_payloads(
                raw_archive,
                [
                    make_post_json(post_id).encode()
                    for post_id in range(start_id, start_id + 500)
                ],
            )
        assert (
            raw_archive.table.read().select(spark_partition_id()).distinct().count() > 3
        )
        raw_archive.maintain(
            notices(spark, *(("delete", 0, post_id) for post_id in range(0, 1500, 7))),
            make_timestamp().date(),
        )
    expected = [
        (make_post_json(post_id).encode(),) for post_id in range(1500) if post_id % 7
    ]
    assert_same_rows(collect_rows(raw_archive.table.read(), "payload"), expected)


def test_window_table_contains_all_final_counts_after_corrections(
    spark, tmp_path, table, awkward_dir
):
    windows_table = KeyedTable(
        spark,
        str(tmp_path),
        windowed.LANGUAGE_WINDOW_SCHEMA,
        windowed.LANGUAGE_WINDOW_KEY,
    )
    windowed.correct_language_windows(table("json_messages"), windows_table)
    assert_same_rows(
        collect_rows(windows_table.read()),
        run_sql(awkward_dir, sql.load_statement("language_windows"))[1],
    )


def test_archive_partitions_by_event_day_and_quarantines_raw_malformed_payloads(
    spark, tmp_path
):
    topic_archive = archive.TopicArchive(spark, str(tmp_path))
    # The truncated payload is synthetic.
    topic_archive.write(
        make_messages_df(
            spark,
            [
                make_post_json(1, make_timestamp(-1)),
                make_post_json(2, make_timestamp(0)),
                '{"id":3',
            ],
        ),
        "first",
    )
    assert sorted(
        partition_dir.name
        for partition_dir in Path(tmp_path).glob("posts/*/event_day=*")
    ) == ["event_day=2018-12-31", "event_day=2019-01-01"]
    assert set(POST.names) <= set(topic_archive.posts.read().columns)
    assert collect_rows(topic_archive.quarantine.read(), "payload", "reason") == [
        (b'{"id":3', "malformed")
    ]


def test_new_consumer_resumes_from_stored_offsets(spark, tmp_path, options):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    consumer_log = archive.ConsumerLog(spark, str(tmp_path / "log"))
    for post_ids in ([1, 2], [3]):
        publish(topic, [make_post_json(post_id) for post_id in post_ids])
        run_options = replace(options, checkpoint=f"{options.checkpoint}/{post_ids[0]}")
        start_stream(
            topic.read_stream(consumer_log.offsets.read(), run_options.checkpoint),
            consumer_log.write,
            run_options,
        ).awaitTermination()
    assert sorted(collect_column(consumer_log.posts.read(), "post.id")) == [1, 2, 3]


def test_phrase_monitor_previews_ten_matches_and_stores_all_decoded_messages(
    spark, tmp_path
):
    outputs = []
    monitor = monitors.PhraseMonitor(spark, str(tmp_path), Console(show=outputs.append))
    texts = ["Artificial Intelligence"] * 12 + ["big data", "other"]
    monitor.write(
        make_messages_df(
            spark,
            [
                *(
                    make_post_json(post_id, text=text)
                    for post_id, text in enumerate(texts)
                ),
                None,
            ],
        ),
        "first",
    )
    header, *preview_lines = outputs[0].splitlines()
    assert header.endswith("12 rows") and len(preview_lines) == 10
    assert_same_rows(
        collect_rows(monitor.posts.read(), "text"), [(text,) for text in [*texts, None]]
    )


def test_phrase_monitor_and_consumer_log_read_each_batch_once(spark, tmp_path, options):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    publish(topic, [make_post_json(post_id, text="big data") for post_id in range(5)])
    writers = {
        "monitor": monitors.PhraseMonitor(
            spark, str(tmp_path / "hits"), Console()
        ).write,
        "log": archive.ConsumerLog(spark, str(tmp_path / "log")).write,
    }
    for name, write_batch in writers.items():
        query = start_stream(
            topic.read_stream(),
            write_batch,
            replace(options, checkpoint=f"{options.checkpoint}/{name}"),
        )
        query.awaitTermination()
        assert sum(progress.numInputRows for progress in query.recentProgress) == 5
