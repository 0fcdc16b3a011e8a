"""Hashtag trend, co-occurrence and engagement reports. ``posts`` are statuses deduplicated to one row per post."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    explode_outer,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tagtide.functions.text import normalize_feed_hashtags, text_tags
from tagtide.functions.times import HOUR, period_number, period_start, add_duration
from tagtide.operators.cooccurrence import frequent_pairs
from tagtide.operators.decoding import decode_posts
from tagtide.operators.graphs import symmetrize_edges, merge_with_neighbours
from tagtide.operators.ranking import last_per_key
from tagtide.operators.skew import skew_join, with_group_totals
from tagtide.schemas import LOG_ORDER, POST_WITH_ENGAGEMENT
from tagtide.workspace import materialize, materialize_with_metrics

_ENGAGEMENT = {
    "replies": "reply_count",
    "retweets": "retweet_count",
    "favorites": "favorite_count",
}


def detect_bursts(
    posts: DataFrame,
    baseline_hours: int = 24,
    min_score: float = 4,
    min_authors: int = 3,
) -> DataFrame:
    """Detect hours in which a tag's usage spikes above its trailing baseline, with at least ``min_authors`` authors.

    ``score`` is the hour's post count divided by (baseline hourly mean + 1). The smoothing means a new tag needs
    several posts to qualify. Hours whose baseline window starts before the first post are excluded.
    """
    # Keep untagged posts under a null tag, because the earliest post may be untagged.
    hourly_counts = materialize(
        posts.withColumn("tag", explode_outer(normalize_feed_hashtags("hashtags")))
        .groupBy("tag", period_start("created_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("posts"),
            count_distinct(when(col("tag").isNotNull(), col("user_id"))).alias(
                "authors"
            ),
            F.min("created_at").alias("first_post"),
        )
    )
    warmup_end = hourly_counts.agg(
        add_duration(F.min("first_post"), baseline_hours * HOUR)
    ).scalar()
    baseline_window = (
        Window.partitionBy("tag")
        .orderBy(period_number("hour_start", HOUR))
        .rangeBetween(-baseline_hours, -1)
    )
    score = baseline_hours * col("posts") / (col("prior_posts") + baseline_hours)
    return (
        hourly_counts.dropna(subset=["tag"])
        .drop("first_post")
        .withColumn("prior_posts", zeroifnull(F.sum("posts").over(baseline_window)))
        .withColumn("score", score)
        .filter((col("score") >= min_score) & (col("authors") >= min_authors))
        .filter(col("hour_start") >= warmup_end)
    )


def find_tag_pairs(posts: DataFrame, min_support: int = 3) -> DataFrame:
    """Find tag pairs that co-occur in at least ``min_support`` posts. ``lift`` is observed over expected count."""
    tag_set = sort_array(normalize_feed_hashtags("hashtags")).alias("items")
    tag_sets, metrics = materialize_with_metrics(
        posts.groupBy(tag_set).agg(count("*").alias("weight")),
        tagged_posts=F.sum(when(size("items") > 0, col("weight"))),
    )
    expected_count = (
        col("posts_a").cast("double") * col("posts_b") / lit(metrics["tagged_posts"])
    )
    return (
        frequent_pairs(tag_sets, min_support)
        .toDF("tag_a", "tag_b", "together", "posts_a", "posts_b")
        .withColumn("lift", col("together") / expected_count)
    )


def detect_communities(posts: DataFrame, min_support: int = 3) -> DataFrame:
    """Cluster co-occurring tags as drafts for keyword files. Each community is named after its most used tag.

    Each tag is merged with the neighbour that has the highest excess co-occurrence (observed minus expected), so
    popular tags are not merged through chance overlap alone. Tags with no positive association are excluded.
    ``cohesion`` is the fraction of a tag's excess co-occurrence that falls within its community.
    """
    edges = materialize(
        find_tag_pairs(posts, min_support)
        .filter(col("lift") > 1)
        .withColumn("surplus", col("together") * (1 - 1 / col("lift")))
        .withColumnsRenamed({"tag_a": "a", "tag_b": "b"})
    )
    strongest_first = struct(-col("surplus"), sort_array(array("node", "other")))
    communities = merge_with_neighbours(edges, strongest_first)

    node_post_count = when(col("node") < col("other"), col("posts_a")).otherwise(
        col("posts_b")
    )
    internal_surplus = when(col("root") == col("other_root"), col("surplus"))
    tag_stats = materialize(
        symmetrize_edges(edges)
        .transform(skew_join, communities, ["node"])
        .transform(skew_join, communities.toDF("other", "other_root"), ["other"])
        .groupBy(col("node").alias("tag"), "root")
        .agg(
            F.max(node_post_count).alias("posts"),
            (F.sum(internal_surplus) / F.sum("surplus")).alias("cohesion"),
        )
    )

    most_used_first = struct((-col("posts")).alias("rank"), "tag")
    community_aggs = {
        "top": (F.min, most_used_first),
        "community_size": (F.sum, lit(1)),
    }
    return with_group_totals(tag_stats, "root", "tag", **community_aggs).select(
        col("top.tag").alias("community"), "community_size", "tag", "posts", "cohesion"
    )


def aggregate_engagement(
    messages: DataFrame, schema: StructType = POST_WITH_ENGAGEMENT
) -> DataFrame:
    """Return reply, retweet and favorite totals and the most retweeted post per tag, from each post's latest message.

    ``schema`` must declare the three counts both at the top level and under ``user``. Top-level values take precedence.
    """
    paths = [
        path for field in _ENGAGEMENT.values() for path in (field, f"user.{field}")
    ]
    engagement_cols = [
        coalesce(f"post.{field}", f"post.user.{field}", lit(0))
        .cast("bigint")
        .alias(name)
        for name, field in _ENGAGEMENT.items()
    ]
    post_versions = (
        decode_posts(messages, "id", "text", *paths, schema=schema)
        .select(
            "post.id",
            *LOG_ORDER,
            text_tags("post.text").alias("tags"),
            *engagement_cols,
        )
        .dropna(subset=["id"])
    )
    return (
        last_per_key(post_versions, ["id"], LOG_ORDER)
        .withColumn("tag", explode("tags"))
        .groupBy("tag")
        .agg(
            count("*").alias("posts"),
            *(F.sum(name).alias(name) for name in _ENGAGEMENT),
            min_by("id", struct(-col("retweets"), "id")).alias("top_post_id"),
        )
    )
