"""Console previews of micro-batches. Only displayed rows are collected to the driver, regardless of batch size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lit, row_number, struct, to_json

from tagtide.functions.columns import ColumnOrName, alias_columns
from tagtide.streaming.runner import BatchWriter, parse_batch_number
from tagtide.workspace import cached

PREVIEW_ROWS = 10
TABLE_ROWS = 20


class Console:
    """A sink that prints each batch's row count and first rows, one JSON object per line."""

    def __init__(self, limit: int = PREVIEW_ROWS, show: Callable[[str], None] = print):
        self._limit = limit
        self._show = show

    def write(self, rows: DataFrame, batch_id: str) -> None:
        """Print one batch."""
        as_json = to_json(struct("*"), {"ignoreNullFields": "false"})
        with cached(rows):
            row_count = rows.count()
            lines = [
                line for (line,) in rows.limit(self._limit).select(as_json).collect()
            ]
        self._show("\n".join([f"--- batch {batch_id}: {row_count} rows", *lines]))


class TableConsole:
    """A sink that prints each batch's first ``limit`` rows by ``order`` as a table, noting if rows were omitted.

    Cells are truncated to 20 characters if ``truncate`` is set. The optional ``transcript`` writer receives the
    printed rows untruncated, with ``batch_no``, ``row_no`` and the batch's row count as ``table_rows``.
    """

    def __init__(
        self,
        order: Sequence[ColumnOrName],
        limit: int = TABLE_ROWS,
        truncate: bool = True,
        transcript: BatchWriter | None = None,
    ):
        self._order = list(order)
        self._limit = limit
        self._truncate = truncate
        self._transcript = transcript

    def write(self, rows: DataFrame, batch_id: str) -> None:
        """Print one batch."""
        batch_no = parse_batch_number(batch_id)
        with cached(rows):
            size = rows.count()
            print(f"--- batch {batch_no}: {size} rows")
            sorted_df = rows.orderBy(*self._order)
            sorted_df.show(self._limit, self._truncate)
            if self._transcript:
                row_no = row_number().over(Window.orderBy(*self._order))
                metadata = alias_columns(
                    batch_no=lit(batch_no),
                    row_no=row_no,
                    table_rows=lit(size).cast("bigint"),
                )
                self._transcript(
                    sorted_df.limit(self._limit).select("*", *metadata), batch_id
                )
