"""Coordinated posting detection: multiple accounts publishing the same text within minutes."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    min_by,
    struct,
)

from tagtide.functions.columns import with_pushdown_barrier, alias_columns
from tagtide.functions.text import normalize_text
from tagtide.functions.times import period_number, add_duration
from tagtide.operators.skew import skew_join
from tagtide.workspace import materialize


def find_duplicate_text_runs(
    posts: DataFrame, gap: timedelta = timedelta(minutes=7), min_authors: int = 3
) -> DataFrame:
    """Find runs of posts with the same normalized text and at least ``min_authors`` distinct authors.

    Consecutive posts in a run are at most ``gap`` apart. Retweets and empty normalized texts are excluded.
    A run cannot break within a time bucket of length ``gap``, so buckets are sessionized instead of posts.
    This avoids sorting all posts of a very frequent text in a single task.
    """
    normalized_posts = materialize(
        posts.filter(~col("text").startswith("RT @"))
        .select(
            "status_id",
            "user_id",
            "created_at",
            with_pushdown_barrier(normalize_text("text")).alias("wording"),
        )
        .filter(col("wording") != "")
        .withColumn("cell", period_number("created_at", gap))
    )
    post_aggs = alias_columns(
        first_post=F.min("created_at"), last_post=F.max("created_at"), posts=count("*")
    )
    text_window = Window.partitionBy("wording").orderBy("cell")
    time_buckets = (
        normalized_posts.groupBy("wording", "cell")
        .agg(*post_aggs)
        .withColumn(
            "after_pause",
            col("first_post") > add_duration(lag("last_post").over(text_window), gap),
        )
        .withColumn("run", count_if("after_pause").over(text_window))
        .withColumn("posts", F.sum("posts").over(Window.partitionBy("wording", "run")))
        .filter(col("posts") >= min_authors)
        .select("wording", "cell", "run")
    )
    author_aggs = alias_columns(
        authors=count_distinct("user_id"),
        first_user_id=min_by("user_id", struct("created_at", "status_id")),
    )
    runs = (
        skew_join(normalized_posts, time_buckets, ["wording", "cell"])
        .groupBy("wording", "run")
        .agg(*post_aggs, *author_aggs)
    )
    return runs.filter(col("authors") >= min_authors).drop("run")
