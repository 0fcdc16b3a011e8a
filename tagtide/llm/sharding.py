"""Assigning records to weighted shards by rendezvous hashing, in built-in expressions only.

Every shard draws a score for a key, and the best score wins. A draw depends on nothing but the key and the shard,
so adding a shard, retiring one or changing one weight moves records only to or from that shard.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    lit,
    log,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tagtide.functions.columns import ColumnOrName
from tagtide.llm.tasks import unique_column_name
from tagtide.session import parallelism

_UNIFORM_HASH_BITS = 52
_MAX_BROADCAST_OFFSETS = 2**20


def rendezvous_shard(key: ColumnOrName, weights: Sequence[float]) -> Column:
    """The shard of a key, where shard ``i`` gets a share of ``weights[i]``. A weight of zero retires a shard.

    Null is a key like any other. Equal scores go to the later shard.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("weights must be finite, not negative and not all zero")

    def bid(shard: int, weight: float) -> Column:
        draw = shiftrightunsigned(xxhash64(key, lit(shard)), 64 - _UNIFORM_HASH_BITS)
        score = log((draw + 0.5) / 2**_UNIFORM_HASH_BITS) / float(weight)
        return struct(score.alias("score"), lit(shard).alias("shard"))

    bids = [bid(shard, weight) for shard, weight in enumerate(weights) if weight]
    return array_max(array(*bids))["shard"]


def with_placement(
    rows: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    row_id: str = "doc_id",
    output: str = "placement",
) -> DataFrame:
    """Add a struct of each row's ``shard`` and its ``slot``, which counts that shard's rows from 0 without gaps.

    Rows with equal or null ``key`` share a shard, and those equal in ``row_id`` too take consecutive slots in no fixed
    order. No other column is read, and one named ``output`` is replaced. An empty table stays empty.

    A shard, and even one key, may be far too large for a task. It is numbered in lanes by a hash of ``row_id``, and
    each lane starts where the lanes before it end. So slots depend on the session's parallelism; shards never do.
    """
    lanes = min(
        parallelism(rows.sparkSession), max(1, _MAX_BROADCAST_OFFSETS // len(weights))
    )
    shard, lane, first = (
        unique_column_name(rows, f"{output}_{part}")
        for part in ("shard", "lane", "first")
    )
    placed = rows.withColumns(
        {
            shard: rendezvous_shard(key, weights),
            lane: pmod(xxhash64(row_id), lit(lanes)),
        }
    )
    ends = F.sum("count").over(Window.partitionBy(shard).orderBy(lane))
    firsts = (
        placed.groupBy(shard, lane)
        .count()
        .select(shard, lane, (ends - col("count")).alias(first))
    )

    in_lane = row_number().over(Window.partitionBy(shard, lane).orderBy(row_id)) - 1
    placement = struct(col(shard).alias("shard"), (col(first) + in_lane).alias("slot"))
    numbered = placed.join(broadcast(firsts), [shard, lane]).withColumn(
        output, placement
    )
    return numbered.drop(shard, lane, first)
