"""Detect benchmark contamination in training documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, greatest, lit, sequence, size, transform

from tagtide.llm.inverted_index import build_index, search_phrases, extract_index_terms
from tagtide.workspace import make_scratch_path


def build_benchmark_ngrams(benchmark_df: DataFrame, width: int = 10) -> DataFrame:
    """Return ``item_id`` and ``terms`` for each n-gram of ``width`` words. A shorter item yields a single n-gram."""
    if width < 1:
        raise ValueError("a window needs at least one word")
    items_df = benchmark_df.select(
        "item_id", extract_index_terms("text").alias("words")
    ).filter(size("words") > 0)
    starts = sequence(lit(1), greatest(size("words") - width + 1, lit(1)))
    ngrams = transform(starts, lambda start: F.slice("words", start, width))
    return items_df.select("item_id", explode(ngrams).alias("terms"))


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, width: int = 10, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` and the benchmark n-gram ``matches`` for each document.

    This indexes the corpus in the shared scratch directory and searches it once. For multiple benchmarks, reuse the
    index from :func:`build_index` and pass the output of :func:`build_benchmark_ngrams` to :func:`search_phrases`.
    A match may contain up to ``slop`` inserted words.

    Null and empty texts in either input have no words. Each document row produces one output row, even if its ID is
    duplicated or null. Benchmark rows that share an ``item_id`` (including null) count as one item. Other columns
    are ignored.
    """
    index_df = build_index(docs_df, make_scratch_path(docs_df.sparkSession, "index"))
    return search_phrases(index_df, build_benchmark_ngrams(benchmark_df, width), slop)
