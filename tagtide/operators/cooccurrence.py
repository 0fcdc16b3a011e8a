"""Item co-occurrence counting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    to_json,
)

from tagtide.operators.skew import skew_join
from tagtide.session import parallelism

_SMALL_SET_THRESHOLD = 32


def frequent_pairs(
    itemsets: DataFrame, min_support: int, short_set: int = _SMALL_SET_THRESHOLD
) -> DataFrame:
    """Return all item pairs ``a`` < ``b`` whose exact co-occurrence count ``together`` is at least ``min_support``.

    ``itemsets`` has one row per distinct sorted ``items`` array, with its occurrence count as ``weight``, so
    duplicates add no work. It is scanned several times and should be materialized. ``count_a`` and ``count_b``
    are the total weights of the individual items.

    Pairs are generated only within a row. Itemsets larger than ``short_set`` are first pruned of items too rare
    to be in any frequent pair, then split into blocks that are distributed across tasks.
    """
    frequent_items = (
        itemsets.withColumn("item", explode("items"))
        .groupBy("item")
        .agg(F.sum("weight").alias("count"))
        .filter(col("count") >= min_support)
    )
    is_small = size("items") <= short_set
    small_set_blocks = itemsets.filter(is_small).withColumn("start", lit(1))
    large_set_blocks = _partition_frequent_items(
        itemsets.filter(~is_small), frequent_items, short_set
    )

    block_items = posexplode(F.slice("items", "start", short_set)).alias("offset", "a")
    subsequent_items = F.slice("items", col("start") + col("offset") + 1, size("items"))
    return (
        small_set_blocks.unionByName(large_set_blocks)
        .select("*", block_items)
        .withColumn("b", explode(subsequent_items))
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("together"))
        .filter(col("together") >= min_support)
        .transform(skew_join, frequent_items.toDF("a", "count_a"), ["a"])
        .transform(skew_join, frequent_items.toDF("b", "count_b"), ["b"])
        .select("a", "b", "together", "count_a", "count_b")
    )


def _partition_frequent_items(
    itemsets: DataFrame, frequent_items: DataFrame, block_size: int
) -> DataFrame:
    """Prune infrequent items from each itemset, emit one row per block ``start``, and repartition by block."""
    keyed_itemsets = itemsets.withColumn("set_id", sha2(to_json("items"), 256))
    return (
        keyed_itemsets.select("set_id", "weight", explode("items").alias("item"))
        .transform(skew_join, frequent_items, ["item"], "left_semi")
        .groupBy("set_id", "weight")
        .agg(sort_array(collect_list("item")).alias("items"))
        .withColumn("start", explode(sequence(lit(1), size("items"), lit(block_size))))
        .repartition(parallelism(itemsets.sparkSession), "set_id", "start")
        .drop("set_id")
    )
