from types import SimpleNamespace

import pytest

from tagtide.jobs import producers
from tagtide.operators.basic import union_all
from tagtide.operators.decoding import decode_posts, with_payload_text
from tagtide.schemas import STATUS
from tagtide.session import temporary_settings
from tagtide.sinks.tables import Table
from tagtide.sources.replay import even_slices
from tagtide.sources.tables import read_keywords, stream_files, table_path
from tagtide.sources.text_files import read_captured_posts, read_keyword_files
from tagtide.sources.topics import LATEST, FolderTopic
from tagtide.streaming.runner import start_stream
from tagtide.workspace import make_scratch_path
from tests.helpers import (
    assert_same_rows,
    make_timestamp,
    make_df,
    publish,
    collect_rows,
    collect_column,
)


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic")).create()


def collect_stream_payloads(stream_df, options):
    payloads = []
    start_stream(
        with_payload_text(stream_df),
        lambda batch_df, batch_id: payloads.extend(collect_column(batch_df, "payload")),
        options,
    ).awaitTermination()
    return sorted(payloads)


def test_published_payloads_round_trip_with_increasing_offsets(topic):
    publish(topic, ["a\nb", None])
    publish(topic, ["", " é\t"])
    published_df = with_payload_text(topic.read()).orderBy("log_offset")
    assert collect_column(published_df, "payload") == ["a\nb", None, "", " é\t"]
    assert len(set(collect_rows(published_df, "partition_id", "log_offset"))) == 4


def test_latest_starting_offset_applies_only_to_new_consumers(topic, options):
    publish(topic, ["before"])
    assert (
        collect_stream_payloads(topic.read_stream(LATEST, options.checkpoint), options)
        == []
    )
    publish(topic, ["while stopped"])
    assert collect_stream_payloads(
        topic.read_stream(LATEST, options.checkpoint), options
    ) == ["while stopped"]


@pytest.mark.parametrize("count", [1, 3])
def test_union_of_topic_streams_contains_each_message_once(
    spark, topic, options, count
):
    payloads = [f"{i:02}" for i in range(20)]
    topic.publish(
        make_df(
            spark, [(payload,) for payload in payloads], "payload string"
        ).repartition(5)
    )
    assert (
        collect_stream_payloads(union_all(topic.read_streams(count)), options)
        == payloads
    )


def test_posts_are_routed_to_one_subtopic_per_keyword_file(
    spark, topic, options, awkward_dir
):
    statuses_df = stream_files(spark, table_path(awkward_dir, "statuses"), STATUS)
    producers.route_posts(
        statuses_df, read_keywords(spark, awkward_dir), topic, options
    ).awaitTermination()

    def collect_file_names(source):
        return collect_column(
            decode_posts(source.read(), schema=producers.ROUTED_POST_SCHEMA),
            "post.route.file_name",
        )

    assert (
        collect_file_names(topic.subtopic("007"))
        == [name for name in collect_file_names(topic) if name == "007"]
        != []
    )


def test_keyword_files_do_not_concatenate_words_across_lines(spark, tmp_path):
    (tmp_path / "big data+.txt").write_text(
        "Kelp, reef\r\nai,\n\nkelp", encoding="utf-8"
    )
    hashtags_df = read_keyword_files(spark, [str(tmp_path)]).hashtags()
    assert sorted(collect_rows(hashtags_df)) == [
        ("big data+.txt", "#ai", 1),
        ("big data+.txt", "#kelp", 2),
        ("big data+.txt", "#reef", 1),
    ]


def test_batch_and_streaming_reads_of_capture_files_match(spark, tmp_path, options):
    capture_dir = tmp_path / "captures"
    capture_dir.mkdir()
    # The malformed line is synthetic.
    (capture_dir / "day.jsonl").write_text(
        '{"id":1}\n \t\n[{"id":2},{"id":3}]\n{"id":4} cut off\n'
    )
    table = Table(spark, str(tmp_path / "out"), "id bigint")
    start_stream(
        read_captured_posts(spark, str(capture_dir), streaming=True),
        table.append,
        options,
    ).awaitTermination()
    for posts_df in (table.read(), read_captured_posts(spark, str(capture_dir))):
        assert_same_rows(collect_rows(posts_df, "id"), [(1,), (2,), (3,), (None,)])


def make_session_stub(master, settings):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


@pytest.mark.parametrize("master", ["yarn", "local[2]"])
def test_scratch_path_uses_checkpoint_dir_or_falls_back_to_warehouse(master):
    settings = {"spark.sql.warehouse.dir": "hdfs:///warehouse"}
    assert make_scratch_path(make_session_stub(master, settings), "job").startswith(
        "hdfs:///warehouse/_work/"
    )
    settings["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert make_scratch_path(make_session_stub(master, settings), "job").startswith(
        "hdfs:///shared/tagtide/job-"
    )


def test_topic_streams_push_down_partition_filters(spark, topic, options, capsys):
    publish(topic, ["a"])
    streams = FolderTopic(spark, topic.path, partitions=6).read_streams(3)
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        query = start_stream(
            union_all(streams), lambda batch_df, batch_id: batch_df.count(), options
        )
        query.awaitTermination()
        query.explain()
    assert (
        "GreaterThanOrEqual(partition_id,2), LessThanOrEqual(partition_id,3)"
        in capsys.readouterr().out
    )


def test_replay_slices_stay_balanced_with_outlier_timestamp(spark):
    timestamps_df = make_df(
        spark,
        [(make_timestamp(minute),) for minute in [*range(999), 10**7]],
        "time timestamp",
    )
    slice_sizes = collect_column(
        timestamps_df.groupBy(even_slices(timestamps_df, "time", 10)).count(), "count"
    )
    assert len(slice_sizes) == 10 and max(slice_sizes) <= 102
