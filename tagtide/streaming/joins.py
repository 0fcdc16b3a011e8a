"""Stream-stream interval joins, with time bucketing and salting to handle skew."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, lit, sequence, when

from tagtide.functions.times import period_number, add_duration
from tagtide.operators.skew import salt

HOT_KEY_SALTS = 64

# A time bucket spans this many join intervals, so few rows are replicated to two buckets.
_INTERVALS_PER_TIME_BUCKET = 8


@dataclass(frozen=True)
class JoinSide:
    """One input of a join: a DataFrame and the names of its join key and event-time columns."""

    rows: DataFrame
    key: str
    time: str


def join_streams(
    left: JoinSide,
    right: JoinSide,
    before: timedelta = timedelta(0),
    after: timedelta = timedelta(0),
    how: str = "inner",
    hot_keys: Sequence = (),
    shares: int = 1,
) -> DataFrame:
    """Join rows with equal keys whose right time is at most ``before`` earlier or ``after`` later than the left.

    The inputs may be streaming or batch DataFrames, and must not share column names. If both time columns have a
    watermark, rows that can no longer match are evicted from state. A streaming ``left`` join requires this, and
    emits unmatched rows on eviction.

    Rows are joined on time bucket as well as key, so a hot key is spread over many tasks and each row is compared
    only with rows close in time. For ``hot_keys``, left rows are also salted and right rows are replicated to
    every salt value. Do not change ``hot_keys`` while a checkpoint is in use.

    If hot keys are not known in advance, set ``shares`` to salt all right rows into that many buckets and replicate
    the left rows to each. Pass each micro-batch of such a ``left`` join to :func:`merge_salted_left_join`.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    bucket_size = max(
        (before + after) * _INTERVALS_PER_TIME_BUCKET, timedelta(seconds=1)
    )
    left_time = col(left.time)
    right_time = col(right.time)
    left_is_hot, right_is_hot = (
        col(side.key).isin(list(hot_keys)) for side in (left, right)
    )

    left_salt = when(
        left_is_hot, salt(*left.rows.columns, salts=HOT_KEY_SALTS)
    ).otherwise(0)
    left_df = left.rows.withColumns(
        {"_cell": period_number(left_time, bucket_size), "_salt": left_salt}
    )

    first_bucket = period_number(add_duration(right_time, -after), bucket_size)
    last_bucket = period_number(add_duration(right_time, before), bucket_size)
    max_salt = when(right_is_hot, HOT_KEY_SALTS - 1).otherwise(0).cast("bigint")
    right_df = right.rows.withColumn(
        "_for_cell", explode(sequence(first_bucket, last_bucket))
    )
    right_df = right_df.withColumn("_for_salt", explode(sequence(lit(0), max_salt)))

    left_df = left_df.withColumn("_share", explode(sequence(lit(0), lit(shares - 1))))
    right_df = right_df.withColumn(
        "_own_share", salt(*right.rows.columns, salts=shares).cast("int")
    )

    join_condition = [
        col(left.key) == col(right.key),
        col("_cell") == col("_for_cell"),
        col("_salt") == col("_for_salt"),
        col("_share") == col("_own_share"),
        right_time.between(left_time - lit(before), left_time + lit(after)),
    ]
    joined_df = left_df.join(right_df, join_condition, how)
    return joined_df.drop(
        "_cell", "_salt", "_share", "_for_cell", "_for_salt", "_own_share"
    )


def merge_salted_left_join(
    joined_df: DataFrame, right_key: str, shares: int
) -> DataFrame:
    """Reduce one micro-batch of a left join salted into ``shares`` buckets to the result of a plain left join.

    The join's input rows must be distinct. Each salt bucket emits the left rows it could not match, and all do so in
    the micro-batch whose watermark passes the row. A row is unmatched only if every bucket emits it as unmatched.
    """
    is_match = col(right_key).isNotNull()
    unmatched_counts_df = (
        joined_df.filter(~is_match)
        .groupBy(*joined_df.columns)
        .agg(count("*").alias("_reports"))
    )
    return joined_df.filter(is_match).union(
        unmatched_counts_df.filter(col("_reports") == shares).drop("_reports")
    )
