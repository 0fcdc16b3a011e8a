"""Tests for physical plan properties that affect job scalability."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, xxhash64

from tagtide.jobs import windowed
from tagtide.operators.decoding import decode_valid_records
from tagtide.operators.skew import skew_join
from tagtide.plans import dashboard
from tagtide.schemas import MESSAGE
from tagtide.session import temporary_settings
from tagtide.sources.tables import read_keywords, read_posts, read_table, table_path
from tests.helpers import make_arrow_table, make_timestamp, get_physical_plan


def test_three_filters_share_one_json_parse_with_pruned_schema(spark, sample_dir):
    plan = get_physical_plan(
        windowed.influential_windows(read_table(spark, sample_dir, "json_messages"))
    )
    assert len([line for line in plan.splitlines() if "from_json" in line]) == 1
    assert "friends_count" not in plan
    assert "ReadSchema: struct<payload:binary>" in plan


def test_window_counts_shuffle_once_after_partial_aggregation(spark, sample_dir):
    plan = get_physical_plan(
        windowed.language_windows(read_table(spark, sample_dir, "json_messages"))
    )
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_count")


def test_record_is_split_once_and_unused_fields_are_not_parsed(spark, sample_dir):
    plan = get_physical_plan(
        decode_valid_records(
            read_table(spark, sample_dir, "delimited_messages")
        ).select("text", "user_id")
    )
    assert plan.count("split(") == 1
    assert "MMM dd" not in plan


def test_tracking_a_short_keyword_list_needs_no_shuffle(spark, sample_dir):
    tracked = read_keywords(spark, sample_dir).track(
        read_table(spark, sample_dir, "statuses"), "text"
    )
    assert "Exchange" not in get_physical_plan(tracked)


def test_duplicate_deliveries_are_dropped_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(read_posts(spark, sample_dir))
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]


def test_report_prunes_unused_columns_and_nested_fields(spark, sample_dir):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(dashboard.language_mismatch(spark, sample_dir))
    assert (
        "struct<status_id:bigint,received_at:timestamp,user_id:bigint,lang:string,author:struct<lang:string>>"
        in plan
    )


@pytest.mark.parametrize(("row_groups", "shuffled"), [(1, True), (64, False)])
def test_only_tables_with_few_row_groups_are_repartitioned(
    spark, tmp_path, row_groups, shuffled
):
    rng = random.Random(1)
    rows = [(0, offset, make_timestamp(), rng.randbytes(2**17)) for offset in range(64)]
    path = table_path(tmp_path, "json_messages")
    pq.write_table(
        make_arrow_table(rows, MESSAGE), path, row_group_size=len(rows) // row_groups
    )
    df = read_table(spark, str(tmp_path), "json_messages")
    assert ("Exchange" in get_physical_plan(df)) == (
        shuffled and spark.sparkContext.defaultParallelism > 2
    )
    assert df.count() == len(rows)


def test_skew_join_splits_hot_key_when_joining_an_aggregate(spark):
    skewed_df = spark.range(200_000, numPartitions=16).select(
        expr("if(id % 2 = 0, 0, id % 1000)").alias("key"), xxhash64("id")
    )
    low_threshold_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB",
    }
    with temporary_settings(spark, low_threshold_settings):
        joined = skew_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert joined.toArrow().num_rows == 200_000
        assert "skew=true" in get_physical_plan(joined)
