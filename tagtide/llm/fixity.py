"""Fixity audits of web archives with Merkle trees.

Each file has its own tree: records are the leaves, and each node hashes, in order, the children that start in a fixed
offset range. Ranges are identical across replicas, so nodes can be compared by position even if records are missing.
Trees take about 100 bytes per record and can be persisted, so replicas are hashed in place and never transferred.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_set,
    concat_ws,
    isnotnull,
    lit,
    lower,
    sha2,
    struct,
    transform,
    unhex,
    when,
)

from tagtide.functions.columns import alias_columns
from tagtide.llm.warc import read_records
from tagtide.workspace import materialize, make_scratch_path

# Bytes covered by a node at each level, from the root down to the parents of the leaf records.
LEVEL_SPAN_BYTES = (2**62, 2**24, 2**16)

_NODE_SCHEMA = "file string, offset bigint, sha256 binary"
_LEAF_SCHEMA = (
    f"{_NODE_SCHEMA}, length bigint, intact boolean, record_id string, url string"
)
_NODE_KEY_COLUMNS = ["file", "offset"]


def build_merkle_trees(archive: DataFrame, path: str) -> list[DataFrame]:
    """Write an archive's Merkle trees to the new directory ``path``, and return one DataFrame per level."""
    spark = archive.sparkSession
    headers = col("headers")
    leaves_df = read_records(archive.fillna("", "file"), with_blocks=False).select(
        *_NODE_KEY_COLUMNS,
        "sha256",
        "length",
        "intact",
        *alias_columns(
            record_id=headers["warc-record-id"], url=headers["warc-target-uri"]
        ),
    )
    leaves_df.write.parquet(f"{path}/level-{len(LEVEL_SPAN_BYTES)}")
    for level in reversed(range(len(LEVEL_SPAN_BYTES))):
        children = array_sort(
            collect_set(struct("offset", F.hex("sha256").alias("digest")))
        )
        serialized_children = transform(
            children, lambda child: concat_ws(":", child["offset"], child["digest"])
        )
        digest = unhex(sha2(concat_ws(",", lit(level), serialized_children), 256))
        child_df = _read_level(spark, path, level + 1).withColumn(
            "parent", _parent_offset(level)
        )
        nodes_df = child_df.groupBy("file", "parent").agg(digest.alias("sha256"))
        nodes_df.withColumnRenamed("parent", "offset").write.parquet(
            f"{path}/level-{level}"
        )
    return read_merkle_trees(spark, path)


def read_merkle_trees(spark: SparkSession, path: str) -> list[DataFrame]:
    """Read stored Merkle trees as one DataFrame per level, ordered from file roots to leaf records."""
    return [
        _read_level(spark, path, level) for level in range(len(LEVEL_SPAN_BYTES) + 1)
    ]


def compare_merkle_trees(
    expected: list[DataFrame], found: list[DataFrame]
) -> DataFrame:
    """Return one row per offset where the replicas' records differ. Identical replicas produce no rows.

    Roots are compared first, then only the children of mismatched nodes. ``finding`` is ``moved`` if the same bytes
    appear elsewhere in the other file. Otherwise it is ``missing``, ``extra``, ``corrupt`` (the replica's bytes are
    not a valid record) or ``changed`` (they form a different record).
    """
    diff_df = _differences(expected[0], found[0])
    for level in range(1, len(expected)):
        parents_df = materialize(diff_df.select("file", col("offset").alias("parent")))
        child_dfs = (
            tree[level].withColumn("parent", _parent_offset(level - 1))
            for tree in (expected, found)
        )
        diff_df = _differences(
            *(
                nodes_df.join(parents_df, ["file", "parent"], "left_semi")
                for nodes_df in child_dfs
            )
        )
    return _classify_differences(diff_df)


def audit_replica(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Find damaged records in ``replica`` using :func:`compare_merkle_trees`. Both inputs come from ``read_archive``.

    If a file is null, empty or absent on one side, all its records are reported as missing or extra. Null file names
    are treated as empty strings, duplicate files count once, other columns are ignored, and two empty archives match.
    """
    spark = original.sparkSession
    return compare_merkle_trees(
        *(
            build_merkle_trees(archive, make_scratch_path(spark, "trees"))
            for archive in (original, replica)
        )
    )


def _read_level(spark: SparkSession, path: str, level: int) -> DataFrame:
    return spark.read.schema(
        _LEAF_SCHEMA if level == len(LEVEL_SPAN_BYTES) else _NODE_SCHEMA
    ).parquet(f"{path}/level-{level}")


def _parent_offset(level: int) -> Column:
    return col("offset") - col("offset") % LEVEL_SPAN_BYTES[level]


def _differences(expected: DataFrame, found: DataFrame) -> DataFrame:
    """Return the node keys whose hashes differ, with the ``expected`` and ``found`` nodes as structs."""
    side_dfs = (
        nodes_df.select(*_NODE_KEY_COLUMNS, struct(*nodes_df.columns).alias(side))
        for side, nodes_df in (("expected", expected), ("found", found))
    )
    return (
        next(side_dfs)
        .unionByName(next(side_dfs), allowMissingColumns=True)
        .groupBy(*_NODE_KEY_COLUMNS)
        .agg(*alias_columns(expected=F.max("expected"), found=F.max("found")))
        .filter(~col("expected.sha256").eqNullSafe(col("found.sha256")))
    )


def _classify_differences(diff_df: DataFrame) -> DataFrame:
    diff_df = materialize(diff_df)
    expected = col("expected")
    found = col("found")
    common_hashes_df = diff_df.select("file", "expected.sha256").intersect(
        diff_df.select("file", "found.sha256")
    )
    finding = (
        when(expected["intact"] & ~found["intact"], "corrupt")
        .when(isnotnull("moved"), "moved")
        .when(found.isNull(), "missing")
        .when(expected.isNull(), "extra")
        .otherwise("changed")
    )
    record = coalesce(expected, found)
    return (
        diff_df.withColumn("sha256", record["sha256"])
        .join(
            common_hashes_df.withColumn("moved", lit(True)), ["file", "sha256"], "left"
        )
        .select(
            *_NODE_KEY_COLUMNS,
            *alias_columns(
                finding=finding, record_id=record["record_id"], url=record["url"]
            ),
            *alias_columns(
                expected_length=expected["length"], found_length=found["length"]
            ),
            *alias_columns(
                expected_sha256=lower(F.hex(expected["sha256"])),
                found_sha256=lower(F.hex(found["sha256"])),
            ),
        )
    )
