"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.sources.tables import repartition_if_needed, table_path


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table without repartitioning, for workloads with a low per-row cost."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table, repartitioning it if needed to process its texts in parallel."""
    return repartition_if_needed(
        scan_table(spark, data_dir, name), table_path(data_dir, name)
    )
