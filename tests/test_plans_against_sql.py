"""Tests that every deterministic plan returns the same result as its reference SQL query."""

import pytest
from pyspark.sql.streaming import DataStreamWriter

from tagtide.plans import sql
from tagtide.plans.catalog import all_plans
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows, run_sql

FORBIDDEN_STREAMING_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)
FORBIDDEN_BATCH_OPERATORS = (*FORBIDDEN_STREAMING_OPERATORS, "InArrow")


@pytest.fixture(autouse=True)
def inspected_streams(monkeypatch):
    """Check the last micro-batch of each streaming query for forbidden operators.

    A streaming plan returns only a scan of its output, so its queries must be inspected directly.
    """
    queries = []
    original_start = DataStreamWriter.start

    def start_and_capture(writer):
        queries.append(original_start(writer))
        return queries[-1]

    monkeypatch.setattr(DataStreamWriter, "start", start_and_capture)
    yield
    physical_plans = "".join(query._jsq.explainInternal(False) for query in queries)
    assert not [
        operator
        for operator in FORBIDDEN_STREAMING_OPERATORS
        if operator in physical_plans
    ]


def assert_plan_matches_sql(spark, name, data_dir):
    columns, expected = run_sql(data_dir, sql.load_statement(name))
    result = all_plans()[name](spark, data_dir)
    assert result.columns == columns
    assert_same_rows(collect_rows(result), expected)
    assert not [
        operator
        for operator in FORBIDDEN_BATCH_OPERATORS
        if operator in get_physical_plan(result)
    ]
    return expected


@pytest.mark.parametrize("name", sql.names())
def test_plan_matches_reference_sql(spark, name, data_dir):
    assert assert_plan_matches_sql(
        spark, name, data_dir
    ), "an empty result proves nothing"


@pytest.mark.parametrize("name", all_plans())
def test_plan_handles_empty_tables(spark, name, empty_dir):
    if name in sql.names():
        assert_plan_matches_sql(spark, name, empty_dir)
    else:
        assert collect_rows(all_plans()[name](spark, empty_dir)) == []
