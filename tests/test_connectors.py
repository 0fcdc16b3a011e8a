"""Test the options and rows passed to the Kafka and Elasticsearch connectors, using a fake data source.

Hostnames are placeholders and are never contacted.
"""

import json
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from tagtide.jobs import indexing
from tagtide.operators.decoding import decode_records
from tagtide.schemas import MESSAGE
from tagtide.sinks.search_index import ElasticsearchIndex, open_index
from tagtide.sources.topics import LATEST, OFFSETS_SCHEMA, KafkaTopic, open_topic
from tests.helpers import (
    RECORD_TEXT,
    make_timestamp,
    make_df,
    make_messages_df,
    collect_rows,
)


@pytest.fixture
def written(spark, monkeypatch, tmp_path):
    """Patch both connectors and return a function that lists an ``[options, row]`` pair per written row."""
    output_dir = str(tmp_path)

    class RecordingReaderWriter(DataSourceReader, DataSourceWriter):
        def __init__(self, options):
            self.options = dict(options)

        def read(self, partition):
            yield json.dumps(self.options).encode(), 3, 17, datetime(
                2019, 1, 1, tzinfo=UTC
            )

        def write(self, rows):
            with Path(output_dir, "written").open("a") as log:
                log.writelines(
                    json.dumps([self.options, row.asDict(True)], default=repr) + "\n"
                    for row in rows
                )
            return WriterCommitMessage()

    class FakeDataSource(DataSource):
        def schema(self):
            return "value binary, partition int, offset bigint, timestamp timestamp"

        def reader(self, schema):
            return RecordingReaderWriter(self.options)

        def writer(self, schema, overwrite):
            return RecordingReaderWriter(self.options)

    spark.dataSource.register(FakeDataSource)
    monkeypatch.setattr(KafkaTopic, "FORMAT", FakeDataSource.name())
    monkeypatch.setattr(ElasticsearchIndex, "FORMAT", FakeDataSource.name())
    return lambda: [
        json.loads(line)
        for line in Path(output_dir, "written").read_text().splitlines()
    ]


def test_kafka_records_are_read_as_messages(spark, written):
    topic = open_topic(
        spark, "kafka://a.example:9092/posts?minPartitions=64", partitions=4
    )
    ((partition, offset, logged_at, options),) = collect_rows(topic.read())
    assert (partition, offset, logged_at) == (3, 17, make_timestamp())
    assert json.loads(options)["minpartitions"] == "64"
    assert [
        (stream.isStreaming, stream.schema) for stream in topic.read_streams(2)
    ] == [(True, MESSAGE)] * 2


def test_kafka_starting_offsets_and_partition_assignment(spark):
    topic = open_topic(
        spark, "kafka://a.example:9092,b.example:9092/posts", group="team", partitions=4
    )
    assert topic.read_options(LATEST) == {
        "kafka.bootstrap.servers": "a.example:9092,b.example:9092",
        "subscribe": "posts",
        "groupIdPrefix": "team",
        "startingOffsets": "latest",
    }
    assert (
        topic.read_options(make_timestamp().replace(tzinfo=UTC))["startingTimestamp"]
        == "1546300800000"
    )
    resume_options = topic.read_options(
        make_df(spark, [(0, 5), (1, 9)], OFFSETS_SCHEMA), range(1, 4, 2)
    )
    assert json.loads(resume_options["assign"]) == {"posts": [1, 3]}
    assert json.loads(resume_options["startingOffsets"]) == {"posts": {"1": 9, "3": -2}}


def test_kafka_publish_omits_key_and_passes_batching_options(spark, written):
    topic = open_topic(
        spark, "kafka://a.example:9092/posts", batch_size=16384, linger_ms=0
    )
    topic.publish(make_df(spark, [("one",)], "payload string"))
    topic.publish(make_df(spark, [("two", "sea.txt")], "payload string, topic string"))
    (options, first), (_, second) = written()
    assert options == {
        "kafka.bootstrap.servers": "a.example:9092",
        "kafka.batch.size": "16384",
        "kafka.linger.ms": "0",
    }
    assert [first, second] == [
        {"topic": "posts", "value": "b'one'"},
        {"topic": "posts.sea.txt", "value": "b'two'"},
    ]


def test_elasticsearch_upsert_enables_auto_create_and_writes_one_nested_document_per_id(
    spark, written
):
    index = open_index(
        spark,
        "es://search.example:9200/posts?es.net.ssl=true",
        indexing.RECORD_DOCUMENT,
    )
    index.upsert(
        indexing.to_record_documents(
            decode_records(make_messages_df(spark, [RECORD_TEXT] * 2))
        )
    )
    ((options, document),) = written()
    expected_options = {
        "es.nodes": "search.example:9200",
        "es.resource": "posts",
        "es.net.ssl": "true",
        "es.index.auto.create": "true",
        "es.mapping.id": "tweetId",
        "es.mapping.version.type": "external_gte",
    }
    assert document[options["es.mapping.version"]] == 1546300801000000
    assert expected_options.items() <= options.items()
    assert (
        document["tweetId"],
        document["user"]["userName"],
        document["logPosition"]["logOffset"],
    ) == (7, "Sam", 1)
