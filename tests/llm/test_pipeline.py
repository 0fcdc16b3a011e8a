"""The documents and the credential in this file are made up for the tests."""

import pytest

import corpus_pipeline
from tagtide.llm import stages
from tagtide.sources.tables import table_path
from tests.helpers import make_df
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_df_rows_equal,
    make_edge_case_rows,
    make_documents_df,
    generate_text,
)

QUESTION = generate_text("question", 30)


@pytest.fixture(scope="module")
def planted():
    clean_docs = {n: generate_text(n, 300) for n in range(100, 160)}
    low_quality_docs = {
        n: generate_text(n, 300).replace(" ", "### ") for n in range(200, 215)
    }
    return (
        clean_docs
        | low_quality_docs
        | {
            300: "too short",
            301: clean_docs[100],
            302: clean_docs[101].replace(" ", "  ") + " again",
            303: f"{generate_text(303, 150)} {QUESTION} {generate_text(304, 150)}",
            304: f"{generate_text(305, 150)} password=0123456789abcdef01 {generate_text(306, 150)}",
        }
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, planted):
    tables = {
        "documents": (
            [(n, text, len(text)) for n, text in planted.items()],
            "doc_id long, text string, n_chars long",
        ),
        "labels": (
            [(n, int(n < 200), 0) for n in range(100, 212)],
            "doc_id long, quality int, toxic int",
        ),
        "benchmark": ([(1, QUESTION)], "item_id long, text string"),
    }
    path = str(tmp_path_factory.mktemp("corpus"))
    for name, (rows, schema) in tables.items():
        make_df(spark, rows, schema).write.parquet(table_path(path, name))
    return path


def test_pipeline_applies_all_stages_and_keeps_clean_documents(
    spark, folder, planted, library_tokenizer
):
    expected_texts = {n: planted[n] for n in range(100, 160)} | {
        304: planted[304].replace("0123456789abcdef01", "[SECRET]")
    }
    encoded = {
        n: library_tokenizer.encode(text).ids for n, text in expected_texts.items()
    }
    assert_df_rows_equal(
        corpus_pipeline.run(spark, folder),
        [(n, len(ids), ids, True) for n, ids in encoded.items()],
    )


def test_redaction_recomputes_character_count(spark, folder):
    redacted_df = stages.redact_secrets(
        spark, spark.read.parquet(table_path(folder, "documents")), folder
    )
    assert all(row.n_chars == len(row.text) for row in redacted_df.collect())


@pytest.mark.parametrize(
    ("stage", "kept_ids"),
    [
        (stages.drop_low_quality, [3, 4, 5, 10, 40, 40, 40, None]),
        (stages.drop_near_duplicates, [-2, 1, 2, 3, 5, 6, 7, 8, 9, 10, 40]),
        (stages.drop_contaminated, [doc_id for doc_id, _ in make_edge_case_rows()]),
        (stages.redact_secrets, [doc_id for doc_id, _ in make_edge_case_rows()]),
    ],
)
def test_stages_preserve_columns_of_edge_case_rows(spark, folder, stage, kept_ids):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    result_df = stage(spark, docs_df, folder)
    assert result_df.dtypes == docs_df.dtypes
    assert_df_rows_equal(
        result_df.drop("text"),
        [
            (doc_id, *(f"my {name}" for name in CONFLICTING_COLUMNS))
            for doc_id in kept_ids
        ],
    )
    assert set(map(tuple, result_df.select("doc_id", "text").collect())) <= set(
        make_edge_case_rows()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES[:-1])
def test_stages_support_dots_and_backticks_in_column_names(spark, folder, name, stage):
    rows = [
        (1, generate_text(1, 80), "a", "b"),
        *[(2, generate_text(2, 80), "c", "d")] * 2,
    ]
    docs_df = make_df(
        spark,
        rows,
        "doc_id long, text string, `text.origin` string, `odd `` name` string",
    )
    result_df = stage(spark, docs_df, folder)
    assert result_df.columns == docs_df.columns
    assert set(map(tuple, result_df.collect())) == set(rows)


def test_encodes_all_edge_case_rows(spark, folder, library_tokenizer):
    encoded_df = stages.encode_documents(
        spark, make_documents_df(spark, make_edge_case_rows()), folder
    ).drop("n_tokens")
    assert_df_rows_equal(
        encoded_df,
        [
            (doc_id, library_tokenizer.encode(text or "").ids, True)
            for doc_id, text in make_edge_case_rows()
        ],
    )


def test_invalid_utf8_is_flagged_as_lossy(spark, folder):
    # Synthetic input: an ASCII letter followed by a byte that is never valid in UTF-8.
    docs_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF' AS STRING) AS text")
    assert stages.encode_documents(spark, docs_df, folder).first().is_lossless is False


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_empty_input_produces_empty_output(spark, folder, name, stage):
    assert stage(spark, make_documents_df(spark, []), folder).collect() == []
