"""The texts, chat turns and the credential in this file are made up for the tests."""

import pytest
from pyspark.errors import AnalysisException

from tagtide.llm import cli
from tagtide.llm.warc import write_warc
from tests.helpers import make_df
from tests.llm.corpus import assert_df_rows_equal, generate_text

TEXTS = {
    1: generate_text(1, 80),
    2: generate_text(1, 80),
    3: "password=0123456789abcdef01",
}


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    tables = {
        "docs": (list(TEXTS.items()), "doc_id long, text string"),
        "labels": ([(1, 1, 0)], "doc_id long, quality int, toxic int"),
        "benchmark": (
            [(7, " ".join(TEXTS[1].split()[5:17]))],
            "item_id long, text string",
        ),
        "turns": (
            [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello")],
            "conv_id long, turn int, role string, text string",
        ),
    }
    for name, (rows, schema) in tables.items():
        make_df(spark, rows, schema).write.parquet(str(input_dir / name))
    for name, html in (("crawl", "<p>one</p>"), ("replica", "<p>two</p>")):
        pages_df = make_df(
            spark,
            [(1, "https://example.org/", html)],
            "page_id long, url string, html string",
        )
        write_warc(pages_df.coalesce(1), str(input_dir / name))
    return input_dir


@pytest.fixture
def run(spark, inputs, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, name: spark)

    def run_command(command, table, *options):
        cli.main(
            [command, str(inputs / table), str(tmp_path / "output"), *map(str, options)]
        )
        return spark.read.parquet(str(tmp_path / "output"))

    return run_command


def test_quality(run, inputs):
    quality_df = run("quality", "docs", "--labels", inputs / "labels")
    assert_df_rows_equal(
        quality_df.select("doc_id", "quality.kept"), [(1, True), (2, True), (3, False)]
    )


def test_repeats(run):
    deduplicated_df = run("repeats", "docs", "--length", 20).select("doc_id", "kept")
    assert_df_rows_equal(
        deduplicated_df,
        [(doc_id, text.encode()) for doc_id, text in (TEXTS | {2: ""}).items()],
    )


def test_secrets_are_redacted_in_output(run):
    redacted_df = run("secrets", "docs")
    assert redacted_df.columns == ["doc_id", "spans", "redacted"]
    assert_df_rows_equal(
        redacted_df.select("doc_id", "redacted"),
        [(1, None), (2, None), (3, "password=[SECRET]")],
    )


@pytest.mark.parametrize("options", [[], ["--streamed"]])
def test_audit_warc(run, inputs, options):
    findings_df = run("audit-warc", "crawl", "--replica", inputs / "replica", *options)
    assert_df_rows_equal(
        findings_df.select("finding", "url"), [("changed", "https://example.org/")]
    )


def test_near_duplicates(run):
    assert_df_rows_equal(
        run("near-duplicates", "docs").drop("fingerprint"), [(1, 1), (2, 1), (3, 3)]
    )


def test_contamination(run, inputs):
    matches_df = run("contamination", "docs", "--benchmark", inputs / "benchmark")
    assert_df_rows_equal(
        matches_df.select("doc_id", "matches"),
        [(1, [("7", 5, 17)]), (2, [("7", 5, 17)]), (3, [])],
    )


def test_token_counts(run, library_tokenizer):
    counts = [
        (doc_id, len(library_tokenizer.encode(text).ids))
        for doc_id, text in TEXTS.items()
    ]
    assert_df_rows_equal(
        run("token-counts", "docs").select("doc_id", "n_tokens"), counts
    )


def test_encode(run, library_tokenizer):
    assert_df_rows_equal(
        run("encode", "docs"),
        [(n, library_tokenizer.encode(text).ids) for n, text in TEXTS.items()],
    )


def test_chat(run):
    assert_df_rows_equal(
        run("chat", "turns").select("text"),
        [("<s>user<|text|>Hi</s><s>assistant<|text|>Hello</s>",)],
    )


def test_shard_does_not_overwrite_existing_output(run):
    sharded_df = run("shard", "docs", "--weights", 0, 1)
    with pytest.raises(AnalysisException, match="already exists"):
        run("shard", "docs", "--weights", 1)
    assert_df_rows_equal(sharded_df.select("placement.*"), [(1, 0), (1, 1), (1, 2)])
