"""A copy-on-write table that updates or deletes rows by rewriting only the affected files."""

from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, substring_index

from tagtide import files
from tagtide.functions.columns import alias_columns
from tagtide.schemas import LONG, STRING, extend
from tagtide.sinks.tables import Table

_REWRITES = "rewrites"
_RETIRED = "_retired"
_COMMIT_PREFIX = "commit="


class RewritableTable(Table):
    """A Parquet table whose commits can supersede earlier files. File names are relative to the table root."""

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self.read_files(self.live_files()).select(*self.schema.names)

    def live_files(self) -> list[str]:
        """List the data files in the current snapshot."""
        file_urls = self.read_commits(self.live_commits()).inputFiles()
        return sorted(
            {_COMMIT_PREFIX + url.rpartition(_COMMIT_PREFIX)[2] for url in file_urls}
            - self._retired()
        )

    def read_files(self, file_names: Collection[str]) -> DataFrame:
        """Read the given files, adding ``file`` (name), ``file_bytes`` (size) and ``file_row`` (row index)."""
        if not file_names:
            placeholders = {
                "file": lit(""),
                "file_bytes": lit(0).cast(LONG),
                "file_row": lit(0).cast(LONG),
            }
            return self.read_commits([]).drop("commit").withColumns(placeholders)
        reader = self.spark.read.schema(extend(self.schema, commit=STRING))
        file_name = concat(
            lit(_COMMIT_PREFIX),
            substring_index("_metadata.file_path", _COMMIT_PREFIX, -1),
        )
        metadata = alias_columns(
            file=file_name,
            file_bytes="_metadata.file_size",
            file_row="_metadata.row_index",
        )
        return (
            reader.option("basePath", self.path)
            .parquet(*map(self._path_of, file_names))
            .select(*self.schema.names, *metadata)
        )

    def rewrite(self, file_names: Collection[str], rows: DataFrame) -> None:
        """Atomically replace the given files with ``rows``. This is a no-op if ``file_names`` is empty."""
        if file_names:
            self._commit(rows, None, _REWRITES, {_RETIRED: sorted(file_names)})

    def superseded(self) -> list[str]:
        """List obsolete paths. Deleted data is physically purged only when a retention job removes them."""
        return [*super().superseded(), *map(self._path_of, sorted(self._retired()))]

    def _retired(self) -> set[str]:
        rewrites = (
            commit for commit in self.live_commits() if commit.endswith(_REWRITES)
        )
        return {
            name
            for commit in rewrites
            for name in files.read_lines(self.spark, f"{commit}/{_RETIRED}")
        }

    def _path_of(self, file_name: str) -> str:
        return f"{self.path}/{unquote(file_name)}"


def collect_file_names(df: DataFrame) -> list[str]:
    """Collect the distinct ``file`` values. The result is no larger than Spark's own file listing for the table."""
    return [name for (name,) in df.select("file").distinct().collect()]


def is_rewritten() -> Column:
    """Return a predicate for rows whose ``file`` was created by a rewrite rather than an append."""
    return substring_index("file", "/", 1).endswith(_REWRITES)
