"""Scratch directories and intermediate results that tolerate executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from tagtide.functions.columns import alias_columns

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path that no other run uses, inside the shared folder named by ``spark.checkpoint.dir``.

    Without that setting, the context's checkpoint folder is used, and without that a hidden folder of the
    warehouse, which all executors share as well.
    """
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/_work"
    )
    return f"{root.rstrip('/')}/tagtide/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read them back.

    This truncates the lineage, survives executor loss, and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = make_scratch_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows``, and also return the values of ``aggregates`` over them."""
    materialized_df = materialize(rows)
    return (
        materialized_df,
        materialized_df.agg(*alias_columns(**aggregates)).first().asDict(),
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block, unless already cached. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
