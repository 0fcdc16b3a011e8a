"""Joins, group aggregates and running aggregates that stay parallel on skewed data."""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from tagtide.functions.columns import ColumnOrName
from tagtide.workspace import materialize

NUM_SALT_BUCKETS = 1024

Aggregate = Callable[[ColumnOrName], Column]


def salt(*columns: ColumnOrName, salts: int = NUM_SALT_BUCKETS) -> Column:
    """Return a uniformly distributed salt in ``[0, salts)`` that is deterministic across task retries."""
    return pmod(xxhash64(*columns), lit(salts))


def frequent_values(rows: DataFrame, column: str, support: float = 0.01) -> list:
    """Return every value of ``column`` whose relative frequency exceeds ``support``.

    The result may include false positives and has at most ``1 / support`` values.
    """
    return sorted(rows.select(column).dropna().freqItems([column], support).first()[0])


def skew_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split the hot keys of ``rows``.

    Spark splits a skewed join only if both sides are shuffled specifically for it. It cannot do so if one side
    was already grouped by the same keys, or if a downstream step relies on the join's partitioning. Adding a hash
    of the keys to the join keys prevents both cases without changing the result.
    """
    rows, other = (side.withColumn("_hash", xxhash64(*keys)) for side in (rows, other))
    return rows.join(other, [*keys, "_hash"], how).drop("_hash")


def with_group_totals(
    rows: DataFrame,
    key: str,
    row_id_col: str,
    **aggregations: tuple[Aggregate, ColumnOrName],
) -> DataFrame:
    """Add per-``key`` aggregates to each row. They are null where the key is null.

    Uses a two-stage salted aggregation and joins the totals back on key and salt, so each aggregate function
    must be able to merge its own partial results, as ``sum``, ``min`` and ``max`` can.
    """
    key_window = Window.partitionBy(key)
    partial_aggs = [
        agg_func(value).alias(name) for name, (agg_func, value) in aggregations.items()
    ]
    final_aggs = {
        name: agg_func(name).over(key_window)
        for name, (agg_func, _) in aggregations.items()
    }
    salted = rows.withColumn("_salt", salt(row_id_col))
    totals = salted.groupBy(key, "_salt").agg(*partial_aggs).withColumns(final_aggs)
    return salted.join(totals, [key, "_salt"], "left").select(
        *rows.columns, *aggregations
    )


def explode_range(
    rows: DataFrame, first: Column, last: Column, name: str, block: int = 10_000
) -> DataFrame:
    """Explode each row over the inclusive range ``first`` to ``last``, distributing long ranges across tasks."""
    blocks = rows.withColumn("_block", explode(sequence(first, last, lit(block))))
    block_values = sequence("_block", least(col("_block") + block - 1, last))
    return (
        blocks.repartition(*blocks.columns)
        .withColumn(name, explode(block_values))
        .drop("_block")
    )


def with_range_chunks(rows: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition rows by ``order`` into roughly equal partitions and add the partition id as ``chunk``.

    Partition boundaries are sampled, so materialize the result before using its chunks more than once.
    """
    return rows.repartitionByRange(*order).withColumn("chunk", spark_partition_id())


def with_running_max(
    rows: DataFrame, order: Sequence[ColumnOrName], value_col: str, name: str
) -> DataFrame:
    """Add the global running maximum of ``value_col``, including the current row."""
    return _with_running_aggregate(rows, order, col(value_col), F.max, greatest, name)


def with_running_sum(
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    value_col: str,
    name: str,
    cut_by: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Add the global running sum of ``value_col``, including the current row.

    Spark collects a sample of the range partitioning keys to the driver. If ``order`` contains large values, pass
    a coarser key with the same ordering as ``cut_by``.
    """
    return _with_running_aggregate(
        rows, order, zeroifnull(value_col), F.sum, operator.add, name, cut_by
    )


def with_global_row_number(
    rows: DataFrame, order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add a global row number starting at 1."""
    return _with_running_aggregate(rows, order, lit(1), F.sum, operator.add, name)


def _with_running_aggregate(
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    value: Column,
    agg_func: Aggregate,
    combine_func: Callable[[Column, Column], Column],
    name: str,
    cut_by: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Compute a running aggregate within each chunk and combine it with the aggregate of all preceding chunks.

    The unpartitioned window processes only one row per chunk.
    """
    chunked = materialize(with_range_chunks(rows, cut_by or order))
    preceding_window = Window.orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_totals = (
        chunked.groupBy("chunk")
        .agg(agg_func(value).alias("_total"))
        .select("chunk", agg_func("_total").over(preceding_window).alias("_carried"))
    )
    running_window = (
        Window.partitionBy("chunk")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_agg = col("_inside")
    return (
        chunked.withColumn("_inside", agg_func(value).over(running_window))
        .join(prefix_totals, "chunk")
        .select(
            *rows.columns,
            coalesce(combine_func(local_agg, col("_carried")), local_agg).alias(name),
        )
    )
