"""Reply graph reports: threads, connected components, influence and hashtag cascades.

``posts`` are statuses deduplicated to one row per post.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, desc, explode, lit, when

from tagtide.functions.columns import alias_columns
from tagtide.functions.text import normalize_feed_hashtags
from tagtide.operators.graphs import connected_components, find_roots
from tagtide.operators.page_rank import page_rank
from tagtide.operators.ranking import first_per_key
from tagtide.operators.skew import skew_join, with_group_totals
from tagtide.workspace import materialize


def build_reply_threads(posts: DataFrame) -> DataFrame:
    """Return each post's thread root, depth and thread size, and whether the root replies to a missing post.

    All four are null for a post whose reply chain contains a cycle.
    """
    posts = materialize(
        posts.select(
            *alias_columns(node="status_id", replies_to="in_reply_to_status_id")
        )
    )
    is_reply = col("replies_to").isNotNull()
    parents = posts.select(*alias_columns(replies_to="node", parent="node"))
    replies = skew_join(posts.filter(is_reply), parents, ["replies_to"], "left")
    posts_with_roots = find_roots(
        replies.unionByName(posts.filter(~is_reply), allowMissingColumns=True)
    )

    is_orphan = is_reply & col("parent").isNull()
    thread_aggs = {"thread_size": (F.sum, lit(1)), "broken": (F.max, is_orphan)}
    return with_group_totals(posts_with_roots, "root", "node", **thread_aggs).select(
        *alias_columns(
            status_id="node", root_id="root", depth=col("depth").cast("int")
        ),
        *thread_aggs
    )


def compute_influence(posts: DataFrame) -> DataFrame:
    """Compute PageRank for accounts in the reply graph, weighting edges by reply count and excluding self-replies."""
    edges = (
        _replies_to_others(posts)
        .groupBy(*alias_columns(source="user_id", target="in_reply_to_user_id"))
        .agg(count("*").alias("weight"))
    )
    return page_rank(edges).withColumnsRenamed(
        {"node": "user_id", "incoming": "replies_received"}
    )


def find_reply_components(posts: DataFrame) -> DataFrame:
    """Return the id (smallest user id) and size of each account's connected component in the reply graph."""
    endpoints = alias_columns(a="user_id", b=coalesce("in_reply_to_user_id", "user_id"))
    edges = materialize(posts.select(*endpoints).distinct())
    accounts = materialize(
        edges.select(explode(array("a", "b")).alias("node"))
        .distinct()
        .join(connected_components(edges), "node", "left")
        .select(*alias_columns(user_id="node", root=coalesce("root", "node")))
    )
    component_aggs = {
        "component_id": (F.min, "user_id"),
        "component_size": (F.sum, lit(1)),
    }
    return with_group_totals(accounts, "root", "user_id", **component_aggs).drop("root")


def trace_tag_cascades(posts: DataFrame) -> DataFrame:
    """Trace each account's first use of a tag to its source account and the origin of the cascade.

    The source is the most recent prior adopter among the accounts the user had replied to by the time of adoption.
    """
    adoptions = materialize(
        posts.withColumn("tag", explode(normalize_feed_hashtags("hashtags")))
        .groupBy("tag", col("user_id").alias("node"))
        .agg(F.min("created_at").alias("adopted_at"))
    )
    reply_edges = (
        _replies_to_others(posts)
        .groupBy(*alias_columns(follower="user_id", leader="in_reply_to_user_id"))
        .agg(F.min("created_at").alias("since"))
    )
    candidates = (
        _join_shared_tags(reply_edges, adoptions)
        .filter(col("since") <= col("follower_at"))
        .filter(col("leader_at") < col("follower_at"))
        .select("tag", *alias_columns(node="follower", parent="leader"), "leader_at")
    )
    sources = first_per_key(candidates, ["tag", "node"], [desc("leader_at"), "parent"])
    cascades = find_roots(
        adoptions.join(sources.drop("leader_at"), ["tag", "node"], "left"), ["tag"]
    )
    return cascades.select(
        "tag",
        col("node").alias("user_id"),
        "adopted_at",
        col("parent").alias("source_user_id"),
        col("root").alias("origin_user_id"),
        col("depth").cast("int").alias("generation"),
    )


def _replies_to_others(posts: DataFrame) -> DataFrame:
    return posts.filter(col("in_reply_to_user_id") != col("user_id"))


def _join_shared_tags(reply_edges: DataFrame, adoptions: DataFrame) -> DataFrame:
    """Return one row per reply edge and tag used by both accounts, with ``follower_at`` and ``leader_at``.

    The account with fewer tags is joined first, then its tags are looked up for the other account. This avoids
    a Cartesian product of tags and edges for an account that has many of both.
    """

    def choose_column(follower_first_col: str, leader_first_col: str) -> Column:
        is_follower_first = col("follower_tags") <= col("leader_tags")
        return when(is_follower_first, col(follower_first_col)).otherwise(
            col(leader_first_col)
        )

    tag_counts = adoptions.groupBy("node").count()
    return (
        skew_join(
            reply_edges, tag_counts.toDF("follower", "follower_tags"), ["follower"]
        )
        .transform(skew_join, tag_counts.toDF("leader", "leader_tags"), ["leader"])
        .withColumn("listed", choose_column("follower", "leader"))
        .withColumn("probed", choose_column("leader", "follower"))
        .transform(skew_join, adoptions.toDF("tag", "listed", "listed_at"), ["listed"])
        .transform(
            skew_join, adoptions.toDF("tag", "probed", "probed_at"), ["probed", "tag"]
        )
        .withColumn("follower_at", choose_column("listed_at", "probed_at"))
        .withColumn("leader_at", choose_column("probed_at", "listed_at"))
    )
