"""Readers for tables stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tagtide import files, schemas
from tagtide.operators.ranking import current_posts
from tagtide.operators.tracking import Keywords
from tagtide.session import parallelism

SCHEMAS = {
    "statuses": schemas.STATUS,
    "json_messages": schemas.MESSAGE,
    "delimited_messages": schemas.MESSAGE,
    "feed_lines": schemas.FILE_LINE,
    "keyword_lines": schemas.FILE_LINE,
    "feed_notices": schemas.NOTICE,
    "topic_notices": schemas.NOTICE,
    "indexed_posts": schemas.INDEXED_POST,
    "account_labels": schemas.ACCOUNT_LABEL,
}

BATCH_BYTES_CONFIG_KEY = "spark.tagtide.maxBatchBytes"

_BATCH_BYTES_PER_TASK = 256 * 2**20
_REPARTITION_BYTES_PER_TASK = 2 * 2**20
_ROW_GROUP_THRESHOLD = 64


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, without repartitioning. Use when per-row work is cheap."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, repartitioning if needed to decode rows in parallel."""
    return repartition_if_needed(
        scan_table(spark, data_dir, name), table_path(data_dir, name)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table in place as a stream, with no ordering guarantee."""
    path = table_path(data_dir, name)
    return repartition_if_needed(stream_files(spark, path, SCHEMAS[name]), path)


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the statuses table, deduplicated to the latest delivery of each post."""
    return current_posts(scan_table(spark, data_dir, "statuses"))


def read_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the union of control messages from the feed and the producer connections."""
    return scan_table(spark, data_dir, "feed_notices").union(
        scan_table(spark, data_dir, "topic_notices")
    )


def read_keywords(spark: SparkSession, data_dir: str) -> Keywords:
    """Read the keywords from all stored keyword files."""
    return Keywords(read_table(spark, data_dir, "keyword_lines"))


def batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per batch, which bounds reprocessing after a failure.

    The default scales with cluster size.
    """
    configured_bytes = spark.conf.get(BATCH_BYTES_CONFIG_KEY, None)
    return (
        int(configured_bytes)
        if configured_bytes
        else parallelism(spark) * _BATCH_BYTES_PER_TASK
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream existing and new files under ``path`` recursively, regardless of file age."""
    reader = spark.readStream.format(file_format).schema(schema)
    return reader.load(
        path,
        recursiveFileLookup=True,
        maxBytesPerTrigger=batch_bytes(spark),
        maxFileAge="36500d",
    )


def repartition_if_needed(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` if the table at ``path`` has too few row groups to use half the cores.

    Each row group is read by a single task, which would otherwise also decode all its payloads. Large tables have
    enough row groups and are not shuffled.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_row_groups = files.row_groups(
        spark, path, enough=min(num_cores, _ROW_GROUP_THRESHOLD)
    )
    if num_row_groups >= _ROW_GROUP_THRESHOLD:
        return df
    num_partitions = min(
        num_cores, files.size_in_bytes(spark, path) // _REPARTITION_BYTES_PER_TASK
    )
    return (
        df.repartition(num_partitions)
        if 0 < 2 * num_row_groups < num_partitions
        else df
    )
