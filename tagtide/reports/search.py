"""Full-text search over an export of the search index, ranked by BM25."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    explode,
    lit,
    log1p,
    nullifzero,
    size,
)

from tagtide.functions.columns import alias_columns
from tagtide.functions.text import extract_search_terms
from tagtide.operators.ranking import last_per_key, top_per_group
from tagtide.operators.skew import skew_join
from tagtide.workspace import materialize, materialize_with_metrics

# Standard BM25 parameters: k1 controls term frequency saturation, b controls document length normalization.
_BM25_K1 = 1.2
_BM25_B = 0.75


def search_posts(
    indexed_posts: DataFrame, queries: DataFrame, max_hits: int = 10
) -> DataFrame:
    """Return the top ``max_hits`` posts per ``search_text`` and the number of posts matching any of its terms.

    Only the latest document of each post is scored. Non-query terms are filtered out before aggregation, and each
    task emits only its local top hits. Scores equal to six decimal places are ordered by post id.
    """
    documents = last_per_key(indexed_posts, ["tweet_id"], ["indexed_at", "doc_key"])
    doc_length = nullifzero(size("terms"))
    posts, corpus_stats = materialize_with_metrics(
        documents.select("tweet_id", extract_search_terms("text").alias("terms")),
        posts=count(doc_length),
        mean_length=avg(doc_length),
    )
    term = explode(array_distinct(extract_search_terms("search_text"))).alias("term")
    query_terms = materialize(
        queries.select("search_text").distinct().select("search_text", term)
    )
    postings = materialize(
        posts.select(
            "tweet_id", *alias_columns(length=doc_length, term=explode("terms"))
        )
        .join(query_terms, "term", "left_semi")
        .groupBy("tweet_id", "length", "term")
        .count()
    )

    idf = log1p((corpus_stats["posts"] - count("*") + 0.5) / (count("*") + 0.5))
    weights = query_terms.join(
        postings.groupBy("term").agg(idf.alias("rarity")), "term"
    )
    length_norm = _BM25_K1 * (
        1 - _BM25_B + _BM25_B * col("length") / lit(corpus_stats["mean_length"])
    )
    score = F.sum(
        col("rarity") * (_BM25_K1 + 1) * col("count") / (col("count") + length_norm)
    )
    scores = (
        skew_join(postings, weights, ["term"])
        .groupBy("search_text", "tweet_id")
        .agg(score.alias("score"))
    )

    top_hits = top_per_group(
        scores, ["search_text"], [F.round("score", 6).desc(), "tweet_id"], max_hits
    )
    totals = scores.groupBy("search_text").agg(count("score").alias("total_hits"))
    return top_hits.join(totals, "search_text").select(
        "search_text", "rank_no", "tweet_id", "score", "total_hits"
    )
