"""Top-k selection and deduplication by key.

Spark runs a filter on ``row_number`` as a window group limit on both sides of the shuffle. Each map task emits at
most ``k`` rows per group, so a heavily skewed group costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from tagtide.functions.columns import ColumnOrName, as_column


def top_per_group(
    rows: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    k: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the first ``k`` rows of each group sorted by ``order``, with a 1-based rank in ``rank_col``."""
    ranked = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= k)


def first_per_key(
    rows: DataFrame, keys: Sequence[ColumnOrName], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order``."""
    return top_per_group(rows, keys, order, 1, "_rank").drop("_rank")


def last_per_key(
    rows: DataFrame, keys: Sequence[ColumnOrName], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row by ``order``."""
    return first_per_key(rows, keys, [as_column(column).desc() for column in order])


def current_posts(statuses: DataFrame) -> DataFrame:
    """Return the most recently received row for each post. The feed redelivers posts as their counts increase."""
    return last_per_key(statuses, ["status_id"], ["received_at"])
