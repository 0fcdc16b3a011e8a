"""Helpers for building test inputs and comparing results. All timestamps are naive datetimes in UTC."""

import json
import math
from datetime import UTC, datetime, timedelta

import duckdb
import pyarrow as pa
from pyspark.sql import Row
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagtide.plans import sql
from tagtide.schemas import MESSAGE
from tagtide.sources.tables import SCHEMAS, table_path

BASE_TIME = datetime(2019, 1, 1)

# The post and its author are synthetic test data.
RECORD_TEXT = (
    "7 !& hello #ai !& 2 !& 3 !& null !& en !& Wed Oct 10 20:19:24 UTC 2018 !& -1 !& -1 !& "
    "42 !& Sam !& null !&  !& Oslo !& 150 !& 20 !& 5 !& 900 !& Mon Jan 01 00:00:00 PST 2018"
)


def make_timestamp(minutes=0.0, seconds=0.0):
    """Return BASE_TIME plus the given offset."""
    return BASE_TIME + timedelta(minutes=minutes, seconds=seconds)


def to_epoch_millis(timestamp):
    return (timestamp - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def make_post_json(post_id, timestamp=BASE_TIME, text="", **user):
    return json.dumps(
        {
            "id": post_id,
            "text": text,
            "timestamp_ms": str(to_epoch_millis(timestamp)),
            "user": user,
        }
    )


def make_arrow_table(rows, schema):
    """Build an Arrow table from dict or tuple rows and a Spark schema."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_message_rows(payloads, first_offset=0):
    """Build message rows for a single partition, with timestamps one second apart."""
    return [
        (
            0,
            offset,
            make_timestamp(seconds=offset),
            None if payload is None else payload.encode(),
        )
        for offset, payload in enumerate(payloads, first_offset)
    ]


def make_messages_df(spark, payloads, first_offset=0):
    return make_df(spark, make_message_rows(payloads, first_offset), MESSAGE)


def publish(topic, payloads):
    """Publish one batch of payloads to a topic."""
    topic.publish(
        make_df(
            topic.spark, [(payload,) for payload in payloads], "payload string"
        ).coalesce(1)
    )


def _rows_to_tuples(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC).replace(tzinfo=None)
    return (
        tuple(_rows_to_tuples(field) for field in value)
        if isinstance(value, Row)
        else value
    )


def collect_rows(df, *columns):
    """Collect the rows of a DataFrame as tuples, preserving their order."""
    return [
        _rows_to_tuples(row)
        for row in (df.select(*columns) if columns else df).collect()
    ]


def collect_dicts(df):
    return [dict(zip(df.columns, row, strict=True)) for row in collect_rows(df)]


def collect_column(df, column):
    return [value for (value,) in collect_rows(df, column)]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats with a relative tolerance of 1e-9."""

    def sort_key(row):
        return repr(
            [f"{value:.6g}" if isinstance(value, float) else value for value in row]
        )

    def values_equal(left, right):
        both_floats = isinstance(left, float) and isinstance(right, float)
        return math.isclose(left, right, rel_tol=1e-9) if both_floats else left == right

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=False
    ):
        assert all(
            values_equal(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def select(data_dir, dependencies, query):
    """Run a DuckDB query against the shared relations listed in `dependencies` and return its rows."""
    return run_sql(
        data_dir, sql.prepend_dependencies(f"-- needs: {dependencies}\n{query}")
    )[1]


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string, whether or not it has been executed."""
    return df._jdf.queryExecution().executedPlan().toString()
