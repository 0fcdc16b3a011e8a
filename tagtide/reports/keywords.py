"""Reports on how well the keyword files cover the feed. ``posts`` are statuses deduplicated to one row per post."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    transform,
    when,
)

from tagtide.functions.columns import with_pushdown_barrier, alias_columns
from tagtide.functions.text import text_tags
from tagtide.operators.ranking import top_per_group
from tagtide.operators.similarity import edit_distance_join
from tagtide.operators.skew import salt
from tagtide.operators.tracking import Keywords
from tagtide.session import parallelism
from tagtide.workspace import materialize

# 2**14 entries give a standard error of 0.8% in 128 KB.
_AUDIENCE_SKETCH_BITS = 14


def compute_coverage(posts: DataFrame, keywords: Keywords) -> DataFrame:
    """Count each keyword's posts, authors and exclusively matched posts. Unmatched keywords get zero counts."""
    keyword_stats = (
        _with_tags(posts, keywords)
        .withColumn("sole", size("tracked") == 1)
        .withColumn("keyword", explode("tracked"))
        .groupBy("keyword")
        .agg(
            count("*").alias("posts"),
            count_distinct("user_id").alias("authors"),
            count_if("sole").alias("sole_posts"),
            F.max("created_at").alias("last_seen"),
        )
    )
    return keywords.distinct().join(keyword_stats, "keyword", "left").fillna(0)


def suggest_keywords(
    posts: DataFrame, keywords: Keywords, per_keyword: int = 5, min_support: int = 2
) -> DataFrame:
    """Return the untracked tags that co-occur most with each keyword, and how many posts tracking them would add."""
    usage_counts = materialize(
        _with_tags(posts, keywords)
        .withColumn("tag", explode(array_except("tags", "tracked")))
        .groupBy("tag", sort_array("tracked").alias("tracked"))
        .count()
    )
    tag_stats = usage_counts.groupBy("tag").agg(
        F.sum("count").alias("tag_posts"),
        F.sum(when(size("tracked") == 0, col("count")).otherwise(0)).alias(
            "gained_posts"
        ),
    )
    pairs = (
        usage_counts.withColumn("keyword", explode("tracked"))
        .groupBy("keyword", "tag")
        .agg(F.sum("count").alias("together"))
        .filter(col("together") >= min_support)
    )
    return (
        top_per_group(
            pairs, ["keyword"], [desc("together"), "tag"], per_keyword, "suggestion_no"
        )
        .join(tag_stats, "tag")
        .select(
            "keyword", "suggestion_no", "tag", "together", "tag_posts", "gained_posts"
        )
    )


def find_typo_candidates(
    posts: DataFrame,
    keywords: Keywords,
    max_distance: int = 2,
    min_posts: int = 3,
    min_ratio: int = 10,
) -> DataFrame:
    """Find likely misspelled keywords: a similar, untracked tag is used at least ``min_ratio`` times as often."""
    keyword_flags = keywords.distinct().select(
        *alias_columns(word="keyword", listed=lit(True))
    )
    word_counts = materialize(
        posts.select(explode(text_tags("text")).alias("word"))
        .groupBy("word")
        .count()
        .join(keyword_flags, "word", "full")
        .fillna({"count": 0, "listed": False})
        .filter(col("listed") | (col("count") >= min_posts))
    )
    tracked = word_counts.filter("listed").select(
        *alias_columns(keyword="word", keyword_posts="count")
    )
    untracked = word_counts.filter(~col("listed")).select(
        *alias_columns(tag="word", tag_posts="count")
    )
    return (
        edit_distance_join(tracked, "keyword", untracked, "tag", max_distance)
        .filter(col("tag_posts") >= min_ratio * col("keyword_posts"))
        .select("keyword", "tag", "edit_distance", "keyword_posts", "tag_posts")
    )


def estimate_audience_overlap(
    statuses: DataFrame, keywords: Keywords, block_size: int = 64
) -> DataFrame:
    """Estimate the audience sizes and shared author count for every pair of keywords in use.

    The output contains all keyword pairs, so its size depends on the keyword files rather than the feed. Posts are
    aggregated into one theta sketch per keyword, and sketches are hashed into blocks of about ``block_size``. One task
    handles each pair of blocks, so a sketch is shuffled once per block and keyword pairs are built after the shuffle.
    """
    sketches = materialize(
        keywords.per_keyword(statuses, "text")
        .groupBy("keyword")
        .agg(theta_sketch_agg("user_id", _AUDIENCE_SKETCH_BITS).alias("sketch"))
    )
    num_blocks = sketches.count() // block_size + 1
    block = salt("keyword", salts=num_blocks)
    other_block = col("other")
    audience = struct(
        "keyword",
        "sketch",
        *alias_columns(size=theta_sketch_estimate("sketch"), block=block),
    )

    def build_pairs(a: Column) -> Column:
        def should_pair(b: Column) -> Column:
            belongs_to_block_pair = (a["block"] != b["block"]) | (
                col("low") == col("high")
            )
            return (a["keyword"] < b["keyword"]) & belongs_to_block_pair

        return transform(
            F.filter("audiences", should_pair), lambda b: _estimate_pair_overlap(a, b)
        )

    return (
        sketches.withColumn("other", explode(sequence(lit(0), lit(num_blocks - 1))))
        .select(
            *alias_columns(
                low=least(block, other_block),
                high=greatest(block, other_block),
                audience=audience,
            )
        )
        .repartition(parallelism(statuses.sparkSession), "low", "high")
        .groupBy("low", "high")
        .agg(collect_list("audience").alias("audiences"))
        .select(inline(flatten(transform("audiences", build_pairs))))
    )


def _estimate_pair_overlap(a: Column, b: Column) -> Column:
    overlap = theta_sketch_estimate(theta_intersection(a["sketch"], b["sketch"]))
    return struct(
        *alias_columns(
            keyword_a=a["keyword"],
            keyword_b=b["keyword"],
            approx_a=a["size"],
            approx_b=b["size"],
        ),
        least(overlap, a["size"], b["size"]).alias("approx_shared"),
    )


def _with_tags(posts: DataFrame, keywords: Keywords) -> DataFrame:
    """Add the ``tags`` extracted from each post's text and the ``tracked`` subset that matches a keyword."""
    tagged_posts = posts.withColumn("tags", with_pushdown_barrier(text_tags("text")))
    return keywords.with_tracked(tagged_posts, "tags")
