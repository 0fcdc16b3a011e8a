"""End-to-end tests that chain CLI commands into typical workflows."""

import pytest

from tagtide.cli import main
from tagtide.cli.commands import CONSUMERS
from tagtide.jobs import archive, indexing, pairing, windowed
from tagtide.jobs.raw_archive import RawArchive
from tagtide.plans import sql
from tagtide.sinks.search_index import BulkFileIndex
from tagtide.sinks.tables import read_current
from tagtide.sources.tables import table_path
from tagtide.streaming.metrics import ProgressLog
from tests.helpers import (
    assert_same_rows,
    make_timestamp,
    make_post_json,
    collect_rows,
    run_sql,
    collect_column,
)


@pytest.fixture
def command(spark, tmp_path):
    """Return a CLI runner that uses the test Spark session and expands ``@`` to ``tmp_path``."""
    timezone_conf = (
        f"spark.sql.session.timeZone={spark.conf.get('spark.sql.session.timeZone')}"
    )
    (tmp_path / "keywords.txt").write_text("tide, reef")
    return lambda line: main(
        [*line.replace("@", str(tmp_path)).split(), "--conf", timezone_conf]
    )


@pytest.fixture
def published(command, tmp_path):
    (tmp_path / "feed").mkdir()
    texts = ["#Tide big data", "#tides", "#reef Artificial Intelligence"]
    lines = [
        make_post_json(
            post_id, make_timestamp(2), text, id=5, lang="en", followers_count=500
        )
        for post_id, text in enumerate(texts)
    ]
    (tmp_path / "feed" / "day.jsonl").write_text("\n".join(lines))
    command(
        "publish --feed @/feed --keywords @/keywords.txt --topic @/topic --batch-size 100 --linger-ms 5 --once"
    )


def test_language_windows_writes_table_and_progress_log(
    spark, command, published, tmp_path
):
    for _ in range(2):
        command(
            "language-windows --source @/topic --sink @/out --mode update "
            "--checkpoint @/state --progress @/progress --once"
        )
    counts_df = read_current(spark, str(tmp_path / "out"), windowed.LANGUAGE_WINDOW_KEY)
    assert sorted(collect_rows(counts_df)) == [
        (make_timestamp(-3), make_timestamp(4), "en", 2),
        (make_timestamp(0), make_timestamp(7), "en", 2),
    ]
    assert (
        sum(
            collect_column(
                ProgressLog(spark, str(tmp_path / "progress")).read(), "input_rows"
            )
        )
        == 2
    )


@pytest.mark.parametrize(
    ("line", "shown"),
    [
        ("language-windows --source @/topic", "|  en|    2|"),
        ("consume count-by-language --source @/topic", "|  en|    2|"),
        ("consume big-data-texts --source @/topic", "|#Tide big data|"),
        ("language-windows --source @/topic --rows 1", "only showing top 1 row"),
        (
            "consume english-posts --source @/topic --full-cells",
            "|#reef Artificial Intelligence|",
        ),
        ("monitor --source @/topic --streams 3 --output @/out", ": 1 rows"),
        ("tail @/topic --group team", '"topic":"topic"'),
        (
            "keyword-windows --source @/topic --keywords @/keywords.txt --mode update",
            "|   reef|    1|",
        ),
        ("tail @/topic --contains Intelligence", ": 1 rows"),
        ("tail @/topic --start 2999-01-01", ": 0 rows"),
    ],
)
def test_command_prints_expected_output(command, published, capsys, line, shown):
    command(f"{line} --once")
    assert shown in capsys.readouterr().out


@pytest.fixture
def over_tables(command, awkward_dir):
    """Return a CLI runner that expands uppercase placeholders to edge-case table paths."""
    tables = {
        "JSON": "json_messages",
        "RECORDS": "delimited_messages",
        "STATUSES": "statuses",
        "NOTICES": "topic_notices",
    }
    return lambda line: command(
        " ".join(
            table_path(awkward_dir, tables[arg]) if arg in tables else arg
            for arg in line.split()
        )
    )


PLANS_BY_CONSUMER = {
    "english-posts": "english_user_posts",
    "big-data-texts": "big_data_texts",
    "followers-over-100": "followers_over_100",
    "followers-min-max": "followers_min_max",
    "count-by-followers": "count_by_followers",
    "unique-language-windows": "unique_language_windows_restart",
    "client-windows": "client_tumbling_counts",
    "influential-windows": "influential_english_windows",
    "author-profiles": "upsert_author_profiles",
    "flood-alerts": "flood_alerts_stream",
}


@pytest.mark.parametrize(("name", "plan"), PLANS_BY_CONSUMER.items())
def test_consumer_output_matches_reference_sql(
    spark, over_tables, tmp_path, awkward_dir, name, plan
):
    over_tables(f"consume {name} --source JSON --sink @/out --once")
    output_df = read_current(spark, str(tmp_path / "out"), CONSUMERS[name].keys)
    assert_same_rows(
        collect_rows(output_df), run_sql(awkward_dir, sql.load_statement(plan))[1]
    )


def test_reply_pairs_includes_late_arriving_records(
    spark, over_tables, tmp_path, awkward_dir
):
    over_tables(
        "reply-pairs --feed STATUSES --output @/out --delay-minutes 1 --viral-posts 1 2 --once"
    )
    output_df = read_current(
        spark, str(tmp_path / "out"), pairing.REPLY_PAIR_SCHEMA.names
    )
    assert_same_rows(
        collect_rows(output_df),
        run_sql(awkward_dir, sql.load_statement("join_replies_stream"))[1],
    )


def test_raw_archive_ingestion_and_maintenance(spark, over_tables, tmp_path, capsys):
    over_tables("archive-raw JSON RECORDS --output @/raw --once")
    over_tables(
        "maintain-archive --archive @/raw --notices NOTICES --keep-from 2019-01-01"
    )
    assert "rows_before" in capsys.readouterr().out
    assert (
        min(
            collect_column(
                RawArchive(spark, str(tmp_path / "raw")).table.read(), "log_day"
            )
        )
        == make_timestamp().date()
    )


@pytest.mark.parametrize(
    "line",
    [
        *(
            f"consume {name} --source JSON --sink @/out"
            for name in CONSUMERS
            if name not in PLANS_BY_CONSUMER
        ),
        "unite --source JSON --delimited RECORDS --sink @/out",
        "compare --source JSON --delimited RECORDS --sink @/out",
        "watch batches --source JSON --output @/out",
        "watch silences --source JSON --output @/out",
        "top-hashtags hourly --source JSON --output @/out",
        "top-hashtags overall --source JSON --output @/out",
        "publish --format routed --feed STATUSES --keywords @/keywords.txt --topic @/out",
        "language-flow --feed STATUSES --keywords @/keywords.txt --topic @/topic --sink @/out",
        "index-flow --feed STATUSES --keywords @/keywords.txt --topic @/topic --index @/index --quarantine @/out",
    ],
)
def test_command_writes_non_empty_table(spark, over_tables, tmp_path, line):
    over_tables(f"{line} --once")
    assert not spark.read.parquet(
        str(tmp_path / "out"), recursiveFileLookup=True
    ).isEmpty()


def test_index_and_archive_have_same_statuses_after_format_migration(
    spark, command, tmp_path, awkward_dir
):
    command(
        f"publish --format delimited --feed {table_path(awkward_dir, 'statuses')} "
        "--keywords @/keywords.txt --topic @/old --once"
    )
    command(
        "index --format delimited --source @/old --index @/index --quarantine @/bad --once"
    )
    command("migrate --source @/old --topic @/new --quarantine @/bad --once")
    command("archive-topic --source @/new --output @/archive --once")
    command("replay --source @/new --output @/log --resume --once")
    indexed_ids = set(
        collect_column(
            BulkFileIndex(
                spark, str(tmp_path / "index"), indexing.RECORD_DOCUMENT
            ).read(),
            "tweetId",
        )
    )
    assert indexed_ids
    assert (
        set(
            collect_column(
                archive.TopicArchive(spark, str(tmp_path / "archive")).posts.read(),
                "id",
            )
        )
        == indexed_ids
    )
    assert (
        set(
            collect_column(
                archive.ConsumerLog(spark, str(tmp_path / "log")).posts.read(),
                "post.id",
            )
        )
        == indexed_ids
    )


def test_plan_is_listed_and_runs_by_name(spark, command, tmp_path, sample_dir, capsys):
    main(["plans"])
    assert "keyword_coverage" in capsys.readouterr().out
    command(f"run keyword_coverage --data {sample_dir} --output @/out")
    assert_same_rows(
        collect_rows(spark.read.parquet(str(tmp_path / "out"))),
        run_sql(sample_dir, sql.load_statement("keyword_coverage"))[1],
    )
