"""Segment authors by audience size and activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit, log1p, when

from tagtide.operators.ranking import last_per_key

FEATURE_COLUMNS = {
    "log_followers": "author.followers_count",
    "log_friends": "author.friends_count",
    "log_favourites": "author.favourites_count",
    "log_statuses": "author.statuses_count",
}


def build_author_features(posts: DataFrame) -> DataFrame:
    """Return each author's four log-transformed profile counts, from their latest post where all four are valid."""
    order_by = ["created_at", "status_id"]
    log_features = [
        when(col(column) >= 0, log1p(column)).alias(name)
        for name, column in FEATURE_COLUMNS.items()
    ]
    author_features = posts.select("user_id", *order_by, *log_features).dropna()
    return last_per_key(author_features, ["user_id"], order_by).drop(*order_by)


def assign_segments(
    author_features: DataFrame, num_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Assign each author a ``segment`` using k-means. The input is scanned many times, so materialize it first."""
    if author_features.isEmpty():
        return author_features.withColumn("segment", lit(0))
    vectors = VectorAssembler(
        inputCols=list(FEATURE_COLUMNS), outputCol="features"
    ).transform(author_features)
    # Unlike the default solver, the row solver handles inputs with fewer distinct points than clusters.
    model = KMeans(k=num_segments, solver="row", seed=seed, maxIter=50, tol=0.02).fit(
        vectors
    )
    return model.transform(vectors).select(
        *author_features.columns, col("prediction").alias("segment")
    )


def compute_segment_centroids(segmented_authors: DataFrame) -> DataFrame:
    """Return the author count and centroid of each segment."""
    feature_means = (avg(name).alias(name) for name in FEATURE_COLUMNS)
    return segmented_authors.groupBy("segment").agg(
        count("*").alias("authors"), *feature_means
    )
