"""Reports on author activity and profile changes. ``posts`` are statuses deduplicated to one row per post."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    max_by,
    min_by,
    percentile_approx,
    row_number,
    struct,
    unix_date,
)

from tagtide.functions.columns import alias_columns
from tagtide.functions.times import utc_date
from tagtide.operators.decoding import decode_posts
from tagtide.operators.ranking import top_per_group
from tagtide.operators.skew import with_range_chunks
from tagtide.workspace import materialize

PROFILE_FIELDS = ("name", "description", "url", "location", "lang")

# 2**14 registers give a standard error of 0.8% in 16 KB.
_AUTHOR_SKETCH_BITS = 14


def profile_history(posts: DataFrame) -> DataFrame:
    """Build each author's profile history (SCD Type 2), with the validity period and post count of each version.

    A single account can dominate the feed, so posts are split into evenly sized chunks to avoid skew. Runs of
    identical profiles are found within each chunk, then merged across chunks using one row per author and chunk.
    """
    runs = materialize(_profile_runs(posts))
    valid_to = coalesce("valid_to", "next_chunk_at")
    return (
        runs.join(_compute_chunk_offsets(runs), ["user_id", "chunk"])
        .withColumn("version_no", (col("offset") + col("run_no")).cast("int"))
        .groupBy("user_id", "version_no", "profile")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by(valid_to, "chunk").alias("valid_to"),
            F.sum("posts").alias("posts"),
        )
        .select("user_id", "version_no", "profile.*", "valid_from", "valid_to", "posts")
    )


def _profile_runs(posts: DataFrame) -> DataFrame:
    """Find runs of consecutive posts with the same profile, numbered within each author and chunk."""
    order_cols = ["user_id", "created_at", "status_id"]
    profile = struct(*(f"author.{name}" for name in PROFILE_FIELDS)).alias("profile")
    snapshots = posts.filter(col("author").isNotNull()).select(*order_cols, profile)
    chunk_window = Window.partitionBy("user_id", "chunk")
    ordered_window = chunk_window.orderBy("created_at", "status_id")
    return (
        with_range_chunks(snapshots, order_cols)
        .withColumn("place", row_number().over(ordered_window))
        .withColumn(
            "opens", ~col("profile").eqNullSafe(lag("profile").over(ordered_window))
        )
        .withColumn("end", count("*").over(chunk_window) + 1)
        .filter("opens")
        .select(
            "user_id",
            "chunk",
            "profile",
            row_number().over(ordered_window).alias("run_no"),
            col("created_at").alias("valid_from"),
            lead("created_at").over(ordered_window).alias("valid_to"),
            (coalesce(lead("place").over(ordered_window), "end") - col("place")).alias(
                "posts"
            ),
        )
    )


def _compute_chunk_offsets(runs: DataFrame) -> DataFrame:
    """Compute the ``offset`` from run to version numbers and the next chunk's start time, per author and chunk."""
    author_window = Window.partitionBy("user_id").orderBy("chunk")
    continues_previous_run = col("first_profile").eqNullSafe(
        lag("last_profile").over(author_window)
    )
    return (
        runs.groupBy("user_id", "chunk")
        .agg(
            count("*").alias("runs"),
            F.min("valid_from").alias("starts_at"),
            min_by("profile", "run_no").alias("first_profile"),
            max_by("profile", "run_no").alias("last_profile"),
        )
        .withColumn("new_versions", col("runs") - continues_previous_run.cast("int"))
        .select(
            "user_id",
            "chunk",
            (F.sum("new_versions").over(author_window) - col("runs")).alias("offset"),
            lead("starts_at").over(author_window).alias("next_chunk_at"),
        )
    )


def follower_growth(posts: DataFrame) -> DataFrame:
    """Return each author's follower counts per day with a post, and the change since their previous active day."""
    followers = col("author.followers_count")
    author_window = Window.partitionBy("user_id").orderBy("post_day")
    follower_change = col("last_followers").cast("bigint") - lag("last_followers").over(
        author_window
    )
    return (
        posts.filter(followers.isNotNull())
        .groupBy("user_id", utc_date("created_at").alias("post_day"))
        .agg(
            F.min(followers).alias("min_followers"),
            F.max(followers).alias("max_followers"),
            max_by(followers, struct("created_at", "status_id")).alias(
                "last_followers"
            ),
        )
        .withColumn("follower_change", follower_change)
        .withColumn(
            "days_since", datediff("post_day", lag("post_day").over(author_window))
        )
    )


def most_active_authors(messages: DataFrame, per_language: int = 10) -> DataFrame:
    """Return the top authors by distinct post count per user language, with their share of that language's posts."""
    author_stats = materialize(
        decode_posts(messages, "id", "user.id", "user.lang", "user.followers_count")
        .dropna(subset=["post.id", "post.user.id"])
        .groupBy("post.user.lang", col("post.user.id").alias("user_id"))
        .agg(
            count_distinct("post.id").alias("posts"),
            F.max("post.user.followers_count").alias("max_followers"),
        )
    )
    language_totals = author_stats.groupBy(col("lang").alias("of_lang")).agg(
        F.sum("posts").alias("total")
    )
    return (
        top_per_group(author_stats, ["lang"], [desc("posts"), "user_id"], per_language)
        .join(language_totals, col("lang").eqNullSafe(col("of_lang")))
        .withColumn("post_share", col("posts") / col("total"))
        .select("lang", "rank_no", "user_id", "posts", "max_followers", "post_share")
    )


def follower_quantiles(messages: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate follower count quantiles per user language. The relative rank error is at most ``1 / accuracy``."""
    followers = col("post.user.followers_count")
    quantiles = percentile_approx(followers, [0.5, 0.9, 0.99], accuracy)
    return (
        decode_posts(messages, "user.lang", "user.followers_count")
        .filter(followers.isNotNull())
        .groupBy("post.user.lang")
        .agg(
            count("*").alias("messages"),
            F.min(followers).alias("min_followers"),
            F.max(followers).alias("max_followers"),
            *alias_columns(p50=quantiles[0], p90=quantiles[1], p99=quantiles[2]),
        )
    )


def daily_author_sketches(statuses: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of the authors for each post language and day."""
    sketch = hll_sketch_agg("user_id", _AUTHOR_SKETCH_BITS).alias("sketch")
    return statuses.groupBy("lang", utc_date("created_at").alias("post_day")).agg(
        sketch
    )


def rolling_distinct_authors(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling three-day and cumulative distinct authors per language from HyperLogLog sketches.

    A day may have several sketches, so late-arriving posts can be included by appending their sketches.
    """
    language_window = Window.partitionBy("lang").orderBy(unix_date("post_day"))

    def estimate_authors_since(day_offset: int) -> Column:
        merged_sketch = hll_union_agg("sketch").over(
            language_window.rangeBetween(day_offset, 0)
        )
        return hll_sketch_estimate(merged_sketch)

    daily_sketches = sketches.groupBy("lang", "post_day").agg(
        hll_union_agg("sketch").alias("sketch")
    )
    return daily_sketches.select(
        "lang",
        "post_day",
        estimate_authors_since(0).alias("approx_day"),
        estimate_authors_since(-2).alias("approx_3_days"),
        estimate_authors_since(Window.unboundedPreceding).alias("approx_to_date"),
    )
