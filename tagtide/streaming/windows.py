"""Event-time window aggregations for streaming and batch DataFrames."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, window

from tagtide.functions.columns import ColumnOrName, alias_columns

WINDOW_KEY = ("window_start", "window_end")
WATERMARK_DELAY = "7 minutes"


@dataclass(frozen=True)
class TimeWindowSpec:
    """Epoch-aligned windows of length ``size`` that start every ``slide``. Start is inclusive, end is exclusive."""

    size: str
    slide: str

    def of(self, time: ColumnOrName) -> Column:
        """Return the ``window`` column. A row is repeated for each window containing its time, and dropped if none."""
        return window(time, self.size, self.slide)


SLIDING_WINDOWS = TimeWindowSpec("7 minutes", "3 minutes")
HOURLY_WINDOWS = TimeWindowSpec("1 hour", "1 hour")


def window_counts(
    rows: DataFrame,
    keys: Sequence[ColumnOrName] = (),
    windows: TimeWindowSpec = SLIDING_WINDOWS,
    watermark: str | None = None,
    time: str = "event_time",
    **aggregates: Column,
) -> DataFrame:
    """Compute the row ``count`` and any additional ``aggregates`` per window and key.

    With a ``watermark``, a stream in append or update mode evicts a window's state once the maximum event time is
    that far past the window's end, and drops rows that arrive for it later.
    """
    if watermark:
        rows = rows.withWatermark(time, watermark)
    counts_df = rows.groupBy(windows.of(time), *keys).agg(
        *alias_columns(count=count("*"), **aggregates)
    )
    return flatten_window(counts_df)


def flatten_window(rows: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with leading ``window_start`` and ``window_end`` columns."""
    return rows.select(
        *alias_columns(window_start="window.start", window_end="window.end"), "*"
    ).drop("window")
