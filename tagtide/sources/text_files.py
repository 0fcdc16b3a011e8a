"""Readers and writers for keyword files and raw feed captures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    replace,
    substr,
    url_decode,
    url_encode,
)
from pyspark.sql.types import StructType

from tagtide.functions.columns import alias_columns
from tagtide.functions.json_text import parse_json_objects
from tagtide.operators.tracking import Keywords
from tagtide.schemas import POST
from tagtide.sources.tables import stream_files

# Prevents partition type inference from parsing a file name as a number, date or null.
_FILE_NAME_PREFIX = "file-"


def write_keyword_files(lines: DataFrame, output_dir: str) -> None:
    """Write rows of ``file_name``, ``line_no`` and ``line_text`` as text, partitioned by file name."""
    keyed_df = lines.withColumn(
        "list", concat(lit(_FILE_NAME_PREFIX), url_encode("file_name"))
    )
    sorted_df = keyed_df.sortWithinPartitions("list", "line_no")
    sorted_df.select("list", "line_text").write.partitionBy("list").text(output_dir)


def read_keyword_files(spark: SparkSession, paths: Sequence[str]) -> Keywords:
    """Read keywords from text files, directories of text files, or the output of :func:`write_keyword_files`."""
    lines = spark.read.text(list(paths))
    if "list" in lines.columns:
        encoded_name = substr("list", lit(len(_FILE_NAME_PREFIX) + 1))
    else:
        encoded_name = replace("_metadata.file_name", lit("+"), lit("%2B"))
    return Keywords(
        lines.select(
            *alias_columns(file_name=url_decode(encoded_name), line_text="value")
        )
    )


def write_capture_files(lines: DataFrame, output_dir: str) -> None:
    """Write each ``line_text`` unchanged to text files in a new directory."""
    lines.select("line_text").write.text(output_dir)


def read_capture_lines(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """Recursively read the files under ``path``, returning each line as ``line_text``."""
    if streaming:
        return stream_files(spark, path, "line_text string", "text")
    return spark.read.schema("line_text string").text(path, recursiveFileLookup=True)


def read_captured_posts(
    spark: SparkSession, path: str, schema: StructType = POST, streaming: bool = False
) -> DataFrame:
    """Read posts from JSON Lines files, with their fields as top-level columns.

    An array of objects is exploded into one row per object. Blank lines are skipped. Any other line that is not
    a single object produces an all-null row, so corrupt records remain visible in a capture's counts.
    """
    lines = read_capture_lines(spark, path, streaming).filter(
        col("line_text").rlike(r"[^ \t]")
    )
    posts = parse_json_objects(col("line_text"), schema)
    return lines.select(explode(posts).alias("post")).select("post.*")
