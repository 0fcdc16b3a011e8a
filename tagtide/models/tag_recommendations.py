"""Recommend hashtags that an author has not used yet, based on their peers' usage.

Peers are authors with the same most-used tag. A tag's score is the fraction of an author's peers who use it,
smoothed toward its usage rate among all authors. Smaller peer groups are smoothed more strongly.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    max_by,
    struct,
    try_divide,
)

from tagtide.functions.columns import alias_columns
from tagtide.functions.text import normalize_feed_hashtags
from tagtide.functions.times import utc_date
from tagtide.operators.ranking import top_per_group
from tagtide.operators.skew import explode_range, skew_join, with_global_row_number
from tagtide.workspace import materialize

# Weight of the global prior, expressed as an equivalent number of peers.
_PRIOR_PEERS = 20

# Key for the group of all authors. Tags are never empty, so it cannot collide with a peer group.
_GLOBAL_GROUP = ""


def split_tag_uses(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Count ``uses`` per author and tag, split into a training set (before the last day) and a holdout (that day)."""
    last_day = posts.agg(utc_date(F.max("created_at"))).scalar()
    tag_uses = materialize(
        posts.withColumn("held_out", utc_date("created_at") == last_day)
        .withColumn("tag", explode(normalize_feed_hashtags("hashtags")))
        .groupBy("user_id", "tag", "held_out")
        .agg(count("*").alias("uses"))
    )
    return tag_uses.filter(~col("held_out")).drop("held_out"), tag_uses.filter(
        "held_out"
    ).drop("held_out")


def recommend(tag_uses: DataFrame, top_k: int = 5) -> DataFrame:
    """Return each author's exact top-k unused tags without scoring every (author, tag) pair.

    For an author who has used n tags, the best unused tags are among the first n + ``top_k`` entries of two rankings:
    the peer group ranking and the global ranking.
    """
    tag_popularity = tag_uses.groupBy("tag").agg(count("*").alias("tag_authors"))
    top_tag = max_by("tag", struct("uses", "tag_authors", "tag"))
    authors = materialize(
        skew_join(tag_uses, tag_popularity, ["tag"])
        .groupBy("user_id")
        .agg(*alias_columns(group=top_tag, used=count("*")))
    )

    candidates = _select_top_candidates(
        authors, _rank_tags_by_group(tag_uses, tag_popularity, authors), top_k
    )
    score = col("votes") / (col("peers") + _PRIOR_PEERS)
    unused_tags = (
        candidates.groupBy("user_id", "tag")
        .agg(F.max(score).alias("score"))
        .join(tag_uses, ["user_id", "tag"], "left_anti")
    )
    recommendations = top_per_group(
        unused_tags, ["user_id"], [desc("score"), "tag"], top_k
    )
    return recommendations.select("user_id", "rank_no", "tag", "score")


def hit_rate(
    recommendations: DataFrame, train_df: DataFrame, holdout_df: DataFrame
) -> DataFrame:
    """Among training authors who used a new tag on the holdout day, compute the fraction who used a recommended one."""
    new_uses = holdout_df.join(train_df, ["user_id", "tag"], "left_anti")
    return (
        skew_join(new_uses, train_df.select("user_id").distinct(), ["user_id"])
        .join(recommendations, ["user_id", "tag"], "left")
        .groupBy("user_id")
        .agg(count("rank_no").alias("matches"))
        .agg(
            *alias_columns(
                evaluated_authors=count("*"), hits=count_if(col("matches") > 0)
            )
        )
        .withColumn("hit_rate", try_divide("hits", "evaluated_authors"))
    )


def _rank_tags_by_group(
    tag_uses: DataFrame, tag_popularity: DataFrame, authors: DataFrame
) -> DataFrame:
    """Order tags by group and descending ``votes``, and assign a global row number as ``position``."""
    peer_usage = (
        skew_join(tag_uses, authors, ["user_id"])
        .groupBy("group", "tag")
        .agg(count("*").alias("peers_using"))
    )
    global_usage = tag_popularity.withColumns(
        {"group": lit(_GLOBAL_GROUP), "peers_using": lit(0)}
    )
    smoothed_count = col("peers_using") + _PRIOR_PEERS * col("tag_authors") / max(
        authors.count(), 1
    )
    group_tags = (
        skew_join(peer_usage, tag_popularity, ["tag"])
        .unionByName(global_usage)
        .select("group", "tag", smoothed_count.alias("votes"))
    )
    return materialize(
        with_global_row_number(group_tags, ["group", desc("votes"), "tag"], "position")
    )


def _select_top_candidates(
    authors: DataFrame, rankings: DataFrame, top_k: int
) -> DataFrame:
    """For an author with n used tags, select the first n + ``top_k`` entries of the peer and global rankings."""
    group_sizes = authors.groupBy("group").agg(count("*").alias("peers"))
    ranking_bounds = rankings.groupBy(col("group").alias("ranking")).agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    last_position = least("last", col("first") + col("used") + top_k - 1)
    return (
        skew_join(authors, group_sizes, ["group"])
        .withColumn("ranking", explode(array("group", lit(_GLOBAL_GROUP))))
        .transform(skew_join, ranking_bounds, ["ranking"])
        .transform(explode_range, col("first"), last_position, "position")
        .select("user_id", "peers", "position")
        .transform(skew_join, rankings, ["position"])
    )
