import string

from pyspark.sql.functions import array_sort

from tagtide.llm.text_statistics import with_normalized_words
from tests.llm.corpus import (
    assert_df_rows_equal,
    make_edge_case_rows,
    make_documents_df,
)


def extract_sorted_words(text):
    words = {
        word.strip(string.punctuation.encode())
        for word in (text or "").encode().lower().split()
    }
    return [word.decode() for word in sorted(words) if word]


def test_normalized_words_match_brute_force(spark):
    rows = [*make_edge_case_rows(), (50, "(Hello), hello! -- it's 'É' ..."), (51, "?!")]
    result_df = with_normalized_words(make_documents_df(spark, rows)).select(
        "doc_id", array_sort("words")
    )
    assert_df_rows_equal(
        result_df, [(doc_id, extract_sorted_words(text)) for doc_id, text in rows]
    )
