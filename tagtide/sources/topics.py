"""Topics of keyless messages, backed by Kafka or by a directory that emulates it.

Both backends return rows with the ``schemas.MESSAGE`` schema and publish the ``payload`` column of a batch, so
every job runs unchanged on either.
"""

import json
import zlib
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tagtide import files
from tagtide.functions.columns import alias_columns
from tagtide.schemas import MESSAGE, STRING, extend
from tagtide.sinks.tables import Table
from tagtide.sources.tables import stream_files

EARLIEST = "earliest"
LATEST = "latest"

OFFSETS_SCHEMA = "partition_id bigint, next_offset bigint"

# Where a new consumer starts: EARLIEST, LATEST, a timestamp, or stored offsets (OFFSETS_SCHEMA).
# An existing checkpoint takes precedence.
StartPosition = str | datetime | DataFrame

# monotonically_increasing_id() stores the row number within a partition in this many low bits.
_ROW_NUMBER_BITS = 33


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Each batch is published exactly once.

    ``partitions`` is the topic's partition count. It is only used to distribute partitions evenly across streams.
    """

    spark: SparkSession
    path: str
    alias: str | None = None
    partitions: int | None = None

    @property
    def name(self) -> str:
        """The alias if set, otherwise the last path segment."""
        return self.alias or self.path.rstrip("/").rpartition("/")[2]

    def create(self) -> "FolderTopic":
        """Create the directory if it is missing, so that consumers can start before the producer."""
        files.make_directory(self.spark, self.path)
        return self

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return self.spark.read.schema(MESSAGE).parquet(
            self.path, recursiveFileLookup=True
        )

    def read_stream(
        self, start: StartPosition = EARLIEST, checkpoint: str | None = None
    ) -> DataFrame:
        """Stream messages from ``start``. Except for EARLIEST, the starting offsets are saved in ``checkpoint``."""
        messages_df = stream_files(self.spark, self.path, MESSAGE)
        if start == EARLIEST:
            return messages_df
        if checkpoint is None:
            raise ValueError(
                "a start other than the earliest needs the stream's checkpoint"
            )
        offsets_table = Table(
            self.spark,
            f"{checkpoint}/start/{zlib.crc32(self.path.encode())}",
            OFFSETS_SCHEMA,
        )
        if not offsets_table.live_commits():
            offsets_table.replace(self._offsets_at(start))
        is_unread = col("next_offset").isNull() | (
            col("log_offset") >= col("next_offset")
        )
        return (
            messages_df.join(offsets_table.read(), "partition_id", "left")
            .filter(is_unread)
            .select(*MESSAGE.names)
        )

    def read_streams(
        self,
        num_streams: int,
        start: StartPosition = EARLIEST,
        checkpoint: str | None = None,
    ) -> list[DataFrame]:
        """Split the partitions across ``num_streams`` streams, so that each message is in exactly one.

        Each stream reads a contiguous partition range, which lets its scan skip the row groups of other partitions.
        """
        boundaries = [
            (self.partitions or num_streams) * i // num_streams
            for i in range(1, num_streams)
        ]
        ranges = zip(
            [-(2**63), *boundaries],
            [*(boundary - 1 for boundary in boundaries), 2**63 - 1],
            strict=True,
        )
        partition = col("partition_id")
        return [
            self.read_stream(start, checkpoint).filter(partition.between(*bounds))
            for bounds in ranges
        ]

    def publish(self, df: DataFrame, batch_name: str | None = None) -> None:
        """Publish each row's ``payload``, timestamped with ``logged_at``, or the current time without that column.

        If there is a ``topic`` column, the output is partitioned by it; :meth:`subtopic` reads one such partition.
        """
        has_topic_column = "topic" in df.columns
        schema = extend(MESSAGE, topic=STRING) if has_topic_column else MESSAGE
        table = Table(
            self.spark,
            self.path,
            schema,
            partition_by=["topic"] if has_topic_column else [],
        )
        row_number = monotonically_increasing_id().bitwiseAND(2**_ROW_NUMBER_BITS - 1)
        columns = {
            "partition_id": spark_partition_id().cast("bigint"),
            "log_offset": row_number + (table.next_commit_number() << _ROW_NUMBER_BITS),
            "payload": col("payload").cast("binary"),
        }
        if "logged_at" not in df.columns:
            columns["logged_at"] = current_timestamp()
        table.append(df.withColumns(columns), batch_name)

    def subtopic(self, name: str) -> "FolderTopic":
        """Return a topic for reading only the messages published with ``topic`` equal to ``name``."""
        return FolderTopic(self.spark, f"{self.path}/commit=*/topic={name}")

    def _offsets_at(self, start: StartPosition) -> DataFrame:
        if isinstance(start, DataFrame):
            return start
        offset = F.max("log_offset") + 1
        if isinstance(start, datetime):
            candidate_offset = when(col("logged_at") >= start, col("log_offset"))
            offset = coalesce(F.min(candidate_offset), offset)
        elif start != LATEST:
            raise ValueError(f"unknown start position: {start!r}")
        return self.read().groupBy("partition_id").agg(offset.alias("next_offset"))


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, accessed through Spark's Kafka connector. Each batch is published at least once.

    ``group``                      consumer group ID prefix.
    ``batch_size``, ``linger_ms``  producer batching settings.
    ``partitions``                 partition count. Needed to read several streams, or to start at stored offsets.
    ``options``                    extra connector options, such as ``minPartitions`` or security settings.
    """

    FORMAT = "kafka"

    spark: SparkSession
    brokers: str
    name: str
    group: str | None = None
    batch_size: int | None = None
    linger_ms: int | None = None
    partitions: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def create(self) -> "KafkaTopic":
        """No-op: topics are auto-created on first use or provisioned by the cluster's administrators."""
        return self

    def read(self) -> DataFrame:
        """Read all messages that the brokers still retain."""
        return self._load(self.spark.read, EARLIEST)

    def read_stream(
        self, start: StartPosition = EARLIEST, checkpoint: str | None = None
    ) -> DataFrame:
        """Stream messages from ``start``. The connector checkpoints the starting offsets itself."""
        return self._load(self.spark.readStream, start)

    def read_streams(
        self,
        num_streams: int,
        start: StartPosition = EARLIEST,
        checkpoint: str | None = None,
    ) -> list[DataFrame]:
        """Split the partitions across up to ``num_streams`` streams, so that each message is in exactly one."""
        if num_streams == 1:
            return [self.read_stream(start)]
        if not self.partitions:
            raise ValueError(
                "several streams of a Kafka topic need its number of partitions"
            )
        assignments = (
            range(i, self.partitions, num_streams) for i in range(num_streams)
        )
        return [
            self._load(self.spark.readStream, start, assignment)
            for assignment in assignments
            if assignment
        ]

    def publish(self, df: DataFrame, batch_name: str | None = None) -> None:
        """Publish each row's ``payload``. Rows with a ``topic`` column are routed to ``<name>.<topic>``."""
        topic = lit(self.name)
        if "topic" in df.columns:
            topic = concat_ws(".", topic, "topic")
        messages_df = df.select(
            *alias_columns(topic=topic, value=col("payload").cast("binary"))
        )
        messages_df.write.format(self.FORMAT).options(**self.write_options()).mode(
            "append"
        ).save()

    def read_options(
        self, start: StartPosition, partitions: range | None = None
    ) -> dict[str, str]:
        """Build the connector options for reading the whole topic, or only the given ``partitions``."""
        options = {"kafka.bootstrap.servers": self.brokers, **self.options}
        if partitions:
            options["assign"] = json.dumps({self.name: list(partitions)})
        else:
            options["subscribe"] = self.name
        if self.group:
            options["groupIdPrefix"] = self.group
        if isinstance(start, datetime):
            options["startingTimestamp"] = str(int(start.timestamp() * 1000))
            options["startingOffsetsByTimestampStrategy"] = LATEST
        elif isinstance(start, DataFrame):
            offsets = self._stored_offsets(start, partitions)
            options["startingOffsets"] = json.dumps({self.name: offsets})
        else:
            options["startingOffsets"] = start
        return options

    def write_options(self) -> dict[str, str]:
        """Build the connector options for publishing."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "kafka.batch.size": self.batch_size,
            "kafka.linger.ms": self.linger_ms,
            **self.options,
        }
        return {key: str(value) for key, value in options.items() if value is not None}

    def _stored_offsets(
        self, offsets_df: DataFrame, partitions: range | None
    ) -> dict[int, int]:
        """Return each assigned partition's starting offset, defaulting to -2, the connector's value for earliest."""
        stored_offsets = dict(
            offsets_df.select("partition_id", "next_offset").collect()
        )
        assigned_partitions = partitions or range(
            self.partitions or max(stored_offsets, default=0) + 1
        )
        return {
            partition: stored_offsets.get(partition, -2)
            for partition in assigned_partitions
        }

    def _load(
        self,
        reader: DataFrameReader | DataStreamReader,
        start: StartPosition,
        partitions: range | None = None,
    ) -> DataFrame:
        records_df = (
            reader.format(self.FORMAT)
            .options(**self.read_options(start, partitions))
            .load()
        )
        return records_df.select(
            col("partition").cast("bigint").alias("partition_id"),
            *alias_columns(log_offset="offset", logged_at="timestamp", payload="value"),
        )


Topic = FolderTopic | KafkaTopic


def open_topic(spark: SparkSession, uri: str, **kafka_settings) -> Topic:
    """Return a KafkaTopic for ``kafka://host:port/name?option=value``, or a FolderTopic for any other URI or path."""
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme == "kafka":
        return KafkaTopic(
            spark,
            parsed_uri.netloc,
            parsed_uri.path.lstrip("/"),
            options=dict(parse_qsl(parsed_uri.query)),
            **kafka_settings,
        )
    return FolderTopic(spark, uri, partitions=kafka_settings.get("partitions"))
