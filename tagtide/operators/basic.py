"""Projections, filters and simple aggregations for batch and streaming DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tagtide.functions.columns import ColumnOrName, as_column


def project(rows: DataFrame, *expressions: str) -> DataFrame:
    """Select the given SQL expressions. A nested field path is named after its leaf field."""
    return rows.selectExpr(*expressions)


def filter_contains(rows: DataFrame, column: ColumnOrName, text: str) -> DataFrame:
    """Keep rows where ``column`` contains the literal, case-sensitive substring ``text``. Nulls are dropped."""
    return rows.filter(as_column(column).contains(text))


def filter_greater(
    rows: DataFrame, column: ColumnOrName, threshold: float
) -> DataFrame:
    """Keep rows where ``column`` is strictly greater than ``threshold``. Nulls are dropped."""
    return rows.filter(as_column(column) > threshold)


def filter_payload(messages: DataFrame, text: str) -> DataFrame:
    """Keep messages whose raw payload contains ``text``, including malformed messages."""
    return filter_contains(messages, col("payload").cast("string"), text)


def count_by(rows: DataFrame, column: ColumnOrName, sort: bool = False) -> DataFrame:
    """Count rows per value of ``column``, treating null as its own group.

    ``sort`` orders by descending count. Streams can be sorted only in complete output mode.
    """
    counts = rows.groupBy(column).count()
    return counts.orderBy(counts[1].desc(), counts[0]) if sort else counts


def min_max(rows: DataFrame, column: str, suffix: str | None = None) -> DataFrame:
    """Return one row with ``min_<suffix>`` and ``max_<suffix>``. Both are null if there are no non-null values."""
    suffix = suffix or column.rpartition(".")[2]
    return rows.agg(
        F.min(column).alias(f"min_{suffix}"), F.max(column).alias(f"max_{suffix}")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Inputs must be all batch or all streaming."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
