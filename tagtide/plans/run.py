"""Inputs, directories and settings for a single run of a streaming job over stored tables."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tagtide import files
from tagtide.operators.tracking import Keywords
from tagtide.session import parallelism
from tagtide.sinks.tables import KeyedTable, Quarantine, Table
from tagtide.sources.replay import (
    Replay,
    daily_slices,
    even_slices,
    run_replay,
    with_replay_options,
)
from tagtide.sources.tables import batch_bytes, read_table, stream_table, table_path
from tagtide.sources.text_files import read_keyword_files, write_keyword_files
from tagtide.sources.topics import FolderTopic
from tagtide.streaming.runner import StreamOptions, start_sink, start_stream
from tagtide.workspace import make_scratch_path

_MEGABYTE = 2**20
_MEGABYTES_PER_TASK = 32


class Run:
    """Execution context for one run over the named input tables. Methods default to the first input."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        label: str,
        inputs: Sequence[str] = ("json_messages",),
    ):
        self.spark = spark
        self._data_dir = data_dir
        self._inputs = list(inputs)
        self._folder = make_scratch_path(spark, label)
        self._input_bytes = sum(
            files.size_in_bytes(spark, table_path(data_dir, name)) for name in inputs
        )

    def path(self, name: str) -> str:
        """Return a path under this run's scratch directory."""
        return f"{self._folder}/{name}"

    def options(self) -> StreamOptions:
        """Return stream options that process all available input from this run's checkpoint."""
        return StreamOptions(
            self.path("checkpoint"), state_partitions=self._state_partitions()
        )

    def outgrows_a_task(self) -> bool:
        """Return whether the inputs exceed the per-task size target, so hot keys need skew mitigation."""
        return self._input_bytes > _MEGABYTES_PER_TASK * _MEGABYTE

    def table(self, name: str | None = None) -> DataFrame:
        """Read an input table as a batch DataFrame."""
        return read_table(self.spark, self._data_dir, name or self._inputs[0])

    def stream(self, name: str | None = None) -> DataFrame:
        """Read an input table in place as a stream, with no ordering guarantee."""
        return stream_table(self.spark, self._data_dir, name or self._inputs[0])

    def topics(self) -> list[FolderTopic]:
        """Return the inputs as topics to subscribe to, named without the ``_messages`` suffix."""
        return [
            FolderTopic(
                self.spark,
                table_path(self._data_dir, name),
                name.removesuffix("_messages"),
            )
            for name in self._inputs
        ]

    def daily_replay(self) -> Replay:
        """Create a replay of the default input with one batch per ``logged_at`` day."""
        return Replay(self.table(), daily_slices("logged_at"))

    def ordered_replays(self, time_column: str, *tables: DataFrame) -> list[Replay]:
        """Create aligned replays ordered by ``time_column``, in two batches or more for large inputs."""
        num_batches = max(2, math.ceil(self._input_bytes / batch_bytes(self.spark)))
        slices = even_slices(tables[0], time_column, num_batches)
        return [Replay(table, slices) for table in tables]

    def keyword_files(self) -> Keywords:
        """Write the stored keyword lines to text files and read them back as a producer would."""
        write_keyword_files(self.table("keyword_lines"), self.path("keywords"))
        return read_keyword_files(self.spark, [self.path("keywords")])

    def new_topic(self, name: str = "topic") -> FolderTopic:
        """Create an empty output topic."""
        return FolderTopic(self.spark, self.path(name)).create()

    def quarantine(self) -> Quarantine:
        """Return this run's quarantine table."""
        return Quarantine(self.spark, self.path("quarantine"))

    def appended(self, stream_df: DataFrame) -> DataFrame:
        """Write a stream to Parquet in append mode and return the result."""
        start_sink(
            stream_df, "parquet", self.options(), path=self.path("result")
        ).awaitTermination()
        return self.spark.read.schema(stream_df.schema).parquet(self.path("result"))

    def appended_in_steps(
        self, stream_df: DataFrame, replay: Replay, flush: bool = False
    ) -> DataFrame:
        """Like :meth:`appended`, but replay the input one slice at a time."""
        query = start_sink(
            stream_df,
            "parquet",
            with_replay_options(self.options()),
            path=self.path("result"),
        )
        run_replay(query, replay, flush=flush)
        return self.spark.read.schema(stream_df.schema).parquet(self.path("result"))

    def upserted(self, stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert a stream in update mode and return the keyed table. Later calls resume from the checkpoint."""
        table = KeyedTable(self.spark, self.path("result"), stream_df.schema, keys)
        start_stream(
            stream_df, table.upsert, self.options(), "update"
        ).awaitTermination()
        return table.read()

    def completed(self, stream_df: DataFrame) -> DataFrame:
        """Run a stream in complete mode and return the final result table."""
        table = Table(self.spark, self.path("result"), stream_df.schema)
        start_stream(
            stream_df, table.replace, self.options(), "complete"
        ).awaitTermination()
        return table.read()

    def _state_partitions(self) -> int:
        """Choose the number of state partitions from the input size.

        Each partition writes its own files in every batch, so allocate one per MB only up to the core count.
        """
        input_mb = math.ceil(self._input_bytes / _MEGABYTE)
        num_partitions = max(
            min(input_mb, self.spark.sparkContext.defaultParallelism),
            input_mb // _MEGABYTES_PER_TASK,
            1,
        )
        return min(num_partitions, parallelism(self.spark))
