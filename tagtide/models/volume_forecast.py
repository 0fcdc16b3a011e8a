"""Hourly post volume forecasting per language."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    col,
    collect_list,
    count_distinct,
    explode,
    get,
    lit,
    pmod,
    sort_array,
    timestamp_seconds,
    when,
    zeroifnull,
)

from tagtide.functions.columns import alias_columns
from tagtide.functions.times import DAY, period_number, utc_hour_of_day
from tagtide.workspace import materialize

_HOURS_PER_DAY = 24
_NEIGHBOUR_WEIGHT = 0.15


def forecast_last_day(posts: DataFrame) -> DataFrame:
    """Return forecast and actual hourly counts for the last day of ``posts``, using earlier days as history.

    Each hour's baseline is the average of its historical mean and median, which reduces the effect of one-off
    spikes. A weighted moving average with the two adjacent hours then smooths out noise.
    """
    time_cols = alias_columns(
        day=period_number("created_at", DAY), hour=utc_hour_of_day("created_at")
    )
    counts = materialize(posts.groupBy("lang", *time_cols).count())
    target_day, num_days = counts.agg(F.max("day"), count_distinct("day")).first()
    target_day = lit(target_day).cast("bigint")
    baseline = _baseline_volume(col("history"), days=max(num_days - 1, 1))

    hour_offset = col("step")
    weight = when(hour_offset == 0, 1 - 2 * _NEIGHBOUR_WEIGHT).otherwise(
        _NEIGHBOUR_WEIGHT
    )
    hours_since_epoch = target_day * _HOURS_PER_DAY + pmod(
        col("hour") + hour_offset, lit(_HOURS_PER_DAY)
    )
    return (
        _build_hourly_histories(counts, target_day)
        .withColumn("step", explode(lit([-1, 0, 1])))
        .groupBy(
            "lang", timestamp_seconds(hours_since_epoch * 3600).alias("hour_start")
        )
        .agg(
            F.sum(when(hour_offset == 0, col("actual"))).alias("actual"),
            F.sum(weight * baseline).alias("forecast"),
        )
    )


def _build_hourly_histories(counts: DataFrame, target_day: Column) -> DataFrame:
    """Return the ``history`` of non-zero daily counts and the target day's ``actual`` count per language and hour.

    Covers all 24 hours of each language seen before ``target_day``.
    """
    is_historical = col("day") < target_day
    placeholders = (
        counts.filter(is_historical)
        .select("lang", lit(True).alias("wanted"))
        .distinct()
        .withColumn("hour", explode(lit(list(range(_HOURS_PER_DAY)))))
    )
    return (
        counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("lang", "hour")
        .agg(
            collect_list(when(is_historical, col("count"))).alias("history"),
            F.sum(when(~is_historical, col("count")).otherwise(0)).alias("actual"),
            bool_or("wanted").alias("wanted"),
        )
        .filter("wanted")
    )


def _baseline_volume(history: Column, days: int) -> Column:
    """Average the mean and median of the daily counts. Days missing from ``history`` count as zero."""
    counts_desc = sort_array(history, asc=False)
    middle_values = [
        zeroifnull(get(counts_desc, index)) for index in (days // 2, (days - 1) // 2)
    ]
    median = (middle_values[0] + middle_values[1]) / 2
    mean = aggregate(history, lit(0.0), lambda total, count: total + count) / days
    return (mean + median) / 2
