"""File-based tables with exactly-once batch writes.

Each write is staged in a hidden directory and then renamed to ``commit=<number>-<batch_id>``. Readers never see a
partial batch, and a committed batch that is retried after a failure is detected by its id and skipped. No data is
overwritten or deleted. Like a streaming checkpoint, a table requires atomic renames and a single writer at a time.

The ``_head`` file lists the latest commits, so write cost does not grow with the commit history.
"""

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from itertools import islice

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import BooleanType, StructField, StructType

from tagtide import files
from tagtide.functions.columns import ColumnOrName, as_column
from tagtide.operators.ranking import last_per_key
from tagtide.schemas import MESSAGE_KEY, QUARANTINED, STRING, extend
from tagtide.workspace import cached

_DIGITS = 10
_ADDS = "adds"
_REPLACES = "replaces"
_HEAD_COMMITS = 128
_HEAD_END = "end"


class Table:
    """A table that supports atomic batch appends and full replacement."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = list(partition_by)
        self._file_format = file_format

    def append(self, rows: DataFrame, batch_id: str | None = None) -> None:
        """Append ``rows``, unless ``batch_id`` is already among the latest commits."""
        self._commit(rows, batch_id, _ADDS)

    def replace(self, rows: DataFrame, batch_id: str | None = None) -> None:
        """Replace the table contents with ``rows``, which may be derived from the table itself."""
        self._commit(rows, batch_id, _REPLACES)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self.read_commits(self.live_commits()).drop("commit")

    def live_commits(self, limit: int | None = None) -> list[str]:
        """List the commit directories in the current snapshot, newest first. Older commits are no longer read."""
        commit_paths = []
        for name in self._commit_names():
            commit_paths.append(f"{self.path}/{name}")
            if name.endswith(_REPLACES) or len(commit_paths) == limit:
                break
        return commit_paths

    def superseded(self) -> list[str]:
        """List obsolete paths that a retention job may remove."""
        commit_names = list(self._list_commits())
        return [
            f"{self.path}/{name}" for name in commit_names[len(self.live_commits()) :]
        ]

    def read_commits(self, commit_paths: list[str]) -> DataFrame:
        """Read the given commits, adding a ``commit`` column that sorts in write order."""
        schema = extend(self.schema, commit=STRING)
        if not commit_paths:
            return self.spark.range(0).select(*_null_columns(schema))
        reader = self.spark.read.format(self._file_format).schema(schema)
        return reader.load(commit_paths, basePath=self.path).select(*schema.names)

    def has_batch(self, batch_id: str) -> bool:
        """Return whether ``batch_id`` is among the latest commits. A stream only retries its last batch."""
        return _contains_batch(self._latest_commits(), batch_id)

    def next_commit_number(self) -> int:
        """Return the zero-based sequence number of the next commit."""
        return _next_commit_number(self._latest_commits())

    def _commit(
        self,
        rows: DataFrame,
        batch_id: str | None,
        operation: str,
        sidecars: Mapping[str, Sequence[str]] | None = None,
    ) -> None:
        """Atomically commit ``rows`` along with ``sidecars``, a mapping of hidden file names to their lines."""
        latest_commits = self._latest_commits()
        if batch_id and _contains_batch(latest_commits, batch_id):
            # A stream only saves its state when the batch is consumed, so write duplicates to the noop sink.
            rows.write.format("noop").mode("append").save()
            return
        attempt_id = uuid.uuid4().hex
        staging_path = f"{self.path}/_pending-{attempt_id}"
        writer = rows.select(*self.schema.names).write.format(self._file_format)
        writer.partitionBy(self._partition_by).save(staging_path)
        for file_name, lines in (sidecars or {}).items():
            files.write_bytes(
                self.spark, f"{staging_path}/{file_name}", "\n".join(lines).encode()
            )

        commit_name = f"commit={_next_commit_number(latest_commits):0{_DIGITS}}-{batch_id or attempt_id}.{operation}"
        head = [commit_name, *latest_commits[: _HEAD_COMMITS - 1], _HEAD_END]
        files.write_bytes(self.spark, f"{self.path}/_head", "\n".join(head).encode())
        files.rename(self.spark, staging_path, f"{self.path}/{commit_name}")

    def _latest_commits(self) -> list[str]:
        """Read the latest commit names from ``_head``.

        Fall back to a directory listing if the file is missing, partially written or points to a failed commit.
        """
        head = []
        if files.exists(self.spark, f"{self.path}/_head"):
            with suppress(Py4JJavaError):
                head = files.read_lines(self.spark, f"{self.path}/_head")
        if head[-1:] == [_HEAD_END] and files.exists(
            self.spark, f"{self.path}/{head[0]}"
        ):
            return head[:-1]
        return list(islice(self._list_commits(), _HEAD_COMMITS))

    def _commit_names(self) -> Iterator[str]:
        latest_commits = self._latest_commits()
        yield from latest_commits
        if len(latest_commits) == _HEAD_COMMITS:
            yield from (
                name for name in self._list_commits() if name < latest_commits[-1]
            )

    def _list_commits(self) -> Iterator[str]:
        return files.names_descending(self.spark, f"{self.path}/commit=*")


class KeyedTable:
    """A merge-on-read table with one row per key. Null is a valid key value.

    Writes store only changed rows, so their cost does not grow with the table. Reads select the latest
    version of each key. The table is compacted once it exceeds ``max_commits`` live commits.
    Columns listed in ``additive`` are added to the stored value instead of replacing it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        additive: Sequence[str] = (),
        max_commits: int = 100,
    ):
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._versions = Table(spark, path, extend(self.schema, deleted=BooleanType()))
        self._keys = list(keys)
        self._additive = list(additive)
        self._max_commits = max_commits

    def upsert(
        self,
        rows: DataFrame,
        batch_id: str | None = None,
        deletes: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows`` and delete the keys in ``deletes`` in one commit. Keys must be unique across both."""
        changes = rows.select(*self.schema.names, lit(False).alias("deleted"))
        if deletes is not None:
            changes = changes.unionByName(self._markers(deletes))
        self._versions.append(changes, batch_id)
        if len(self._versions.live_commits()) > self._max_commits:
            self.compact()

    def delete(self, rows: DataFrame, batch_id: str | None = None) -> None:
        """Delete the keys in ``rows`` by writing tombstones."""
        self._versions.append(self._markers(rows), batch_id)

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current row for each key, optionally restricted to the keys in ``among``."""
        commits = self._versions.live_commits()
        df = self._versions.read_commits(commits)
        if among is not None:
            df = df.join(among.select(*self._keys), self._keys, "left_semi")
        if len(commits) > 1:
            key_window = Window.partitionBy(*self._keys)
            totals = {name: F.sum(name).over(key_window) for name in self._additive}
            df = last_per_key(df.withColumns(totals), self._keys, ["commit"])
        return df.filter(~col("deleted")).select(*self.schema.names)

    def compact(self) -> None:
        """Rewrite the current rows as a single commit so that reads skip older versions."""
        self._versions.replace(self.read().withColumn("deleted", lit(False)))

    def _markers(self, rows: DataFrame) -> DataFrame:
        if self._additive:
            raise ValueError("a table with additive columns does not support deletes")
        null_columns = _null_columns(
            field for field in self.schema if field.name not in self._keys
        )
        return rows.select(*self._keys, *null_columns, lit(True).alias("deleted"))


class Quarantine(Table):
    """A dead-letter table of rejected messages, with their log position, raw payload and rejection reason."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, QUARANTINED)

    def add(
        self, messages: DataFrame, reason: ColumnOrName, batch_id: str | None = None
    ) -> None:
        """Quarantine messages with a non-null ``reason``."""
        rejected_df = messages.withColumn("reason", as_column(reason)).dropna(
            subset=["reason"]
        )
        self.append(rejected_df, batch_id)

    def add_new(self, messages: DataFrame, reason: ColumnOrName) -> None:
        """Like :meth:`add`, but skip messages whose partition and offset are already quarantined."""
        self.add(messages.join(self.read(), list(MESSAGE_KEY), "left_anti"), reason)

    @contextmanager
    def screen(
        self, messages: DataFrame, reason: ColumnOrName, batch_id: str
    ) -> Iterator[DataFrame]:
        """Quarantine decoded messages with a non-null ``reason`` and yield the valid ones without ``payload``.

        The batch is cached so that it is fetched and decoded only once for both outputs.
        """
        is_rejected = as_column(reason).isNotNull()
        with cached(
            messages.withColumn("payload", when(is_rejected, col("payload")))
        ) as cached_df:
            self.add(cached_df, reason, batch_id)
            yield cached_df.filter(~is_rejected).drop("payload")


def read_current(spark: SparkSession, path: str, keys: Sequence[str] = ()) -> DataFrame:
    """Read a table's current snapshot using the schema in its Parquet files. Keyed tables require ``keys``."""
    schema = spark.read.parquet(path).drop("commit", "deleted").schema
    return (
        KeyedTable(spark, path, schema, keys) if keys else Table(spark, path, schema)
    ).read()


def _contains_batch(commit_names: list[str], batch_id: str) -> bool:
    return any(
        name.partition("-")[2].rpartition(".")[0] == batch_id for name in commit_names
    )


def _next_commit_number(commit_names: list[str]) -> int:
    return (
        int(commit_names[0].removeprefix("commit=").partition("-")[0]) + 1
        if commit_names
        else 0
    )


def _null_columns(fields: Iterable[StructField]) -> list[Column]:
    return [lit(None).cast(field.dataType).alias(field.name) for field in fields]
