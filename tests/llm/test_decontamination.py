import re
from random import Random

import duckdb
import pytest

from tagtide.llm import plans, statements
from tagtide.llm.decontamination import build_benchmark_ngrams, find_contamination
from tagtide.llm.inverted_index import build_index, read_index, search_phrases
from tagtide.session import temporary_settings
from tagtide.sources.tables import table_path
from tests.helpers import make_df
from tests.llm.corpus import (
    assert_df_rows_equal,
    make_edge_case_rows,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def tokenize_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def find_match_end(words, start, ngram, slop):
    remaining = iter(range(start + 1, min(start + len(ngram) + slop, len(words))))
    positions = [
        start,
        *(
            next((pos for pos in remaining if words[pos] == word), None)
            for word in ngram[1:]
        ),
    ]
    return None if None in positions else positions[-1] + 1


def compute_expected_matches(rows, items, ngram_size=10, slop=0):
    ngrams = [
        (str(item_id), terms[start : start + ngram_size])
        for item_id, text in items
        if (terms := tokenize_words(text))
        for start in range(max(len(terms) - ngram_size + 1, 1))
    ]
    for doc_id, text in rows:
        words = tokenize_words(text)
        hits = {
            (item_id, pos)
            for item_id, ngram in ngrams
            for start, word in enumerate(words)
            if word == ngram[0] and (end := find_match_end(words, start, ngram, slop))
            for pos in range(start, end)
        }
        yield doc_id, len(words), len({pos for _, pos in hits}), sorted(hits)


def assert_matches(result_df, expected):
    def expand_spans(row):
        return *row[:3], sorted(
            (str(item), pos)
            for item, start, end in row.matches
            for pos in range(start, end)
        )

    assert sorted(map(expand_spans, result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def benchmark(spark, items):
    return with_conflicting_columns(
        make_df(spark, items, "item_id bigint, text string")
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    items = [
        (10, generate_text("shared", 60)[30:200].upper().replace("É", "é")),
        (9, "two; words!"),
        (9, "one"),
        (8, "ab " * 12),
        (7, "ÄÖÜ İstanbul"),
        (6, "äöü"),
        (5, None),
        (4, "?!"),
        (None, "I'll"),
    ]
    rows = make_edge_case_rows()
    assert_matches(
        find_contamination(make_documents_df(spark, rows), benchmark(spark, items)),
        compute_expected_matches(rows, items),
    )


def test_stored_index_supports_phrase_and_proximity_search(spark, tmp_path):
    rng = Random(0)
    rows = [
        (n, " ".join(rng.choices("aaabbcd", k=rng.randint(0, 30)))) for n in range(150)
    ]
    items = [
        (n, " ".join(rng.choices("aaabbcde", k=rng.randint(1, 8)))) for n in range(25)
    ]
    build_index(
        make_documents_df(spark, rows), str(tmp_path / "index"), segment_bytes=2_000
    )
    index_df = read_index(spark, str(tmp_path / "index"))
    assert index_df.select("segment").distinct().count() > 5
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for slop in (0, 1, 3):
            matches_df = search_phrases(
                index_df, build_benchmark_ngrams(benchmark(spark, items), 5), slop
            )
            assert_matches(matches_df, compute_expected_matches(rows, items, 5, slop))


def test_match_requires_full_ngram_within_one_document(spark):
    words = "one two three four five six seven eight nine ten".split()
    rows = enumerate(
        map(" ".join, [["zero", *words, "more"], words[:9], words[:5], words[5:]])
    )
    matches_df = find_contamination(
        make_documents_df(spark, list(rows)).coalesce(1),
        benchmark(spark, [(1, " ".join(words))]),
    )
    assert_df_rows_equal(
        matches_df,
        [(0, 12, 10, [("1", 1, 11)]), (1, 9, 0, []), (2, 5, 0, []), (3, 5, 0, [])],
    )


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )
    matches_df = find_contamination(
        make_documents_df(spark, [(1, "a"), (2, None)]), benchmark(spark, [])
    )
    assert_df_rows_equal(matches_df, [(1, 1, 0, []), (2, 0, 0, [])])


def test_benchmark_overlap_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(table_path(sample_dir, name)).create_view(name)
        expected = connection.sql(statements.BENCHMARK_OVERLAP).fetchall()
    assert any(row[-1] for row in expected)
    result_df = plans.benchmark_overlap(spark, sample_dir)
    assert_df_rows_equal(result_df, expected)
    assert result_df.count() == len(expected)


def test_rejects_zero_ngram_size(spark):
    with pytest.raises(ValueError, match="one word"):
        build_benchmark_ngrams(benchmark(spark, []), 0)
