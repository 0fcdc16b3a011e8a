"""Tests that Arrow batch sizes are bounded and do not affect results."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import rpad

from tagtide.llm import plans, tasks
from tagtide.llm.inverted_index import build_index
from tagtide.session import temporary_settings
from tests.helpers import make_df
from tests.llm.corpus import assert_df_rows_equal, generate_text


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    session, text_bytes = spark.newSession(), 2**18
    tasks.prepare_workers(session)
    texts_df = session.range(64, numPartitions=1).select(
        rpad("id", text_bytes, "x").alias("text")
    )
    sizes_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n long",
    )
    assert (
        max(row.n for row in sizes_df.collect()) <= tasks.BATCH_BYTES // text_bytes + 1
    )


def test_prepare_workers_preserves_configured_batch_size(spark):
    with temporary_settings(spark, {tasks.BATCH_BYTES_CONFIG_KEY: "123456"}):
        tasks.prepare_workers(spark)
        assert spark.conf.get(tasks.BATCH_BYTES_CONFIG_KEY) == "123456"


def test_index_segments_are_independent_of_batch_size(spark, tmp_path):
    docs_df = make_df(
        spark,
        [(n, generate_text(n, 50)) for n in range(100)],
        "doc_id long, text string",
    ).coalesce(1)

    def build_index_with_batch_size(batch_bytes):
        with temporary_settings(spark, {tasks.BATCH_BYTES_CONFIG_KEY: batch_bytes}):
            return build_index(
                docs_df, str(tmp_path / batch_bytes), segment_bytes=20_000
            )

    small_batch_index_df = build_index_with_batch_size("1000")
    assert small_batch_index_df.select("segment").distinct().count() == 3
    assert_df_rows_equal(
        small_batch_index_df, build_index_with_batch_size("1000000").collect()
    )


@pytest.mark.parametrize("plan", [plans.repeated_passages, plans.benchmark_overlap])
def test_groups_can_span_multiple_batches(spark, sample_dir, plan):
    expected = plan(spark, sample_dir).collect()
    with temporary_settings(spark, {tasks.BATCH_BYTES_CONFIG_KEY: "5000"}):
        assert_df_rows_equal(plan(spark, sample_dir), expected)
