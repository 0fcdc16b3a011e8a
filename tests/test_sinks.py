import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, desc, expr, lit

from tagtide import files
from tagtide.jobs import indexing
from tagtide.operators.decoding import decode_records, decode_timed_posts
from tagtide.sinks import tables
from tagtide.sinks.console import Console, TableConsole
from tagtide.sinks.search_index import BulkFileIndex
from tagtide.sinks.tables import KeyedTable, Table
from tests.helpers import (
    RECORD_TEXT,
    assert_same_rows,
    make_df,
    make_messages_df,
    make_post_json,
    collect_rows,
)

KEY_VALUE_SCHEMA = "key string, value bigint"


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, rows, KEY_VALUE_SCHEMA)


def test_table_starts_empty_and_append_is_idempotent_per_batch_id(
    spark, tmp_path, pairs
):
    table = Table(spark, str(tmp_path / "new"), KEY_VALUE_SCHEMA)
    assert collect_rows(table.read()) == []
    for batch_id, value in [
        ("run-1", 1),
        ("run-1", 2),
        ("run-11", 3),
        ("1", 4),
        (None, 5),
        (None, 5),
    ]:
        table.append(pairs(("a", value)), batch_id)
    assert sorted(collect_rows(table.read(), "value")) == [(1,), (3,), (4,), (5,), (5,)]


def test_failed_write_commits_nothing_and_can_be_retried(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    failing_df = spark.range(8, numPartitions=8).select(
        lit("a").alias("key"), expr("1 div (7 - id)").alias("value")
    )
    with pytest.raises(PySparkException):
        table.append(failing_df, "only")
    assert collect_rows(table.read()) == []
    table.append(pairs(("b", 1)), "only")
    assert collect_rows(table.read()) == [("b", 1)]


def test_replace_keeps_earlier_snapshots_readable(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA, partition_by=["key"])
    table.append(pairs(("a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", col("value") + 1))
    table.append(pairs())
    table.append(pairs(("b", 5)))
    assert sorted(collect_rows(table.read())) == [("a", 2), ("b", 5)]
    assert collect_rows(snapshot_df) == [("a", 1)]


def test_upsert_delete_and_compaction_with_null_key(spark, tmp_path, pairs):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(pairs(("a", 1), ("b", 1), ("c", 1), (None, 1)))
    table.upsert(pairs(("a", None), (None, 2)))
    table.delete(pairs(("b", 0), ("c", 0), ("unknown", 0)))
    table.upsert(pairs(("c", 3)))
    for _ in range(2):
        assert_same_rows(collect_rows(table.read()), [("a", None), ("c", 3), (None, 2)])
        table.compact()


def test_additive_columns_accumulate_across_compactions(spark, tmp_path, pairs):
    table = KeyedTable(
        spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        ["key"],
        additive=["value"],
        max_commits=2,
    )
    for batch_id in ("0", "1", "1", "2", "2", "3"):
        table.upsert(pairs((None, 2)), batch_id)
    assert collect_rows(table.read()) == [(None, 8)]
    assert len(Table(spark, str(tmp_path), KEY_VALUE_SCHEMA).live_commits()) == 2


def test_bulk_files_contain_action_and_nested_document(spark, tmp_path):
    index = BulkFileIndex(spark, str(tmp_path), indexing.RECORD_DOCUMENT)
    index.upsert(
        indexing.to_record_documents(
            decode_records(make_messages_df(spark, [RECORD_TEXT] * 2))
        )
    )
    action, document = (
        json.loads(line)
        for file in Path(tmp_path).glob("*/part-*")
        for line in file.read_text().splitlines()
    )
    assert action == {
        "index": {
            "_id": "7",
            "version": 1546300801000000,
            "version_type": "external_gte",
        }
    }
    assert (document["tweetId"], document["geoLocation"], document["createdAt"]) == (
        7,
        None,
        "2018-10-10T20:19:24.000000Z",
    )
    assert len(document["user"]) == 10 and document["user"]["userFollowersCount"] == 150


def test_replayed_messages_do_not_overwrite_newer_documents(spark, tmp_path):
    index = BulkFileIndex(spark, str(tmp_path), indexing.POST_DOCUMENT)
    for offset, text in [(0, "old"), (1, "new"), (0, "old")]:
        index.upsert(
            indexing.to_post_documents(
                decode_timed_posts(
                    make_messages_df(spark, [make_post_json(1, text=text)], offset)
                )
            )
        )
    for _ in range(2):
        assert collect_rows(index.read(), "id", "text") == [(1, "new")]
        index.compact()


def test_console_shows_row_count_and_up_to_ten_rows_per_batch(spark):
    outputs = []
    for batch_id, row_count in enumerate([25, 3]):
        Console(show=outputs.append).write(spark.range(row_count), str(batch_id))
    assert [text.splitlines()[0] for text in outputs] == [
        "--- batch 0: 25 rows",
        "--- batch 1: 3 rows",
    ]
    assert [len(text.splitlines()) - 1 for text in outputs] == [10, 3]


@pytest.mark.parametrize(
    ("truncate", "cell"), [(True, "x" * 17 + "...|"), (False, "x" * 30 + "|")]
)
def test_table_console_sorts_truncates_and_reports_row_limit(
    spark, capsys, truncate, cell
):
    df = spark.range(5).withColumn("text", lit("x" * 30))
    TableConsole([desc("id")], limit=2, truncate=truncate).write(df, "query-7")
    header, *lines = capsys.readouterr().out.splitlines()
    assert header == "--- batch 7: 5 rows"
    assert [line.split("|")[1].strip() for line in lines if line.endswith(cell)] == [
        "4",
        "3",
    ]
    assert "only showing top 2 rows" in lines


def test_append_avoids_listing_commits_and_recovers_from_truncated_head_file(
    spark, tmp_path, pairs, monkeypatch
):
    monkeypatch.setattr(tables, "_HEAD_COMMITS", 3)
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.append(pairs(("a", 0)))
    with monkeypatch.context() as patch:
        patch.setattr(files, "names_descending", None)
        for i in range(1, 5):
            table.append(pairs(("a", i)), f"run-{i}")
    files.write_bytes(spark, f"{table.path}/_head", b"commit=00")
    for i in (4, 5):
        table.append(pairs(("a", i)), f"run-{i}")
    assert sorted(collect_rows(table.read(), "value")) == [(i,) for i in range(6)]
    table.replace(pairs())
    assert len(table.superseded()) == 6


def test_bulk_file_index_compacts_automatically(spark, tmp_path):
    index = BulkFileIndex(spark, str(tmp_path), indexing.POST_DOCUMENT, max_commits=2)
    for offset in range(3):
        posts_df = decode_timed_posts(
            make_messages_df(spark, [make_post_json(1, text=str(offset))], offset)
        )
        index.upsert(indexing.to_post_documents(posts_df))
    assert collect_rows(index.read(), "text") == [("2",)]
    assert len(Table(spark, str(tmp_path), "value string").live_commits()) == 1
