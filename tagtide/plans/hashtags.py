"""Plans that analyze hashtags and the keyword files that track them."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.jobs.trends import HashtagHeavyHitters, Leaderboard
from tagtide.plans.run import Run
from tagtide.reports import hashtags, keywords
from tagtide.schemas import POST_WITH_ENGAGEMENT
from tagtide.sources.tables import read_keywords, read_posts, read_table


def keyword_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total and exclusive matches per tracked keyword, and identify inactive keywords."""
    return keywords.compute_coverage(
        read_posts(spark, data_dir), read_keywords(spark, data_dir)
    )


def keyword_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to five untracked hashtags that co-occur with each keyword, with the coverage they would add."""
    return keywords.suggest_keywords(
        read_posts(spark, data_dir), read_keywords(spark, data_dir)
    )


def keyword_typo_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keywords at an edit distance of one or two from a much more frequent untracked hashtag."""
    return keywords.find_typo_candidates(
        read_posts(spark, data_dir), read_keywords(spark, data_dir)
    )


def approx_keyword_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of authors shared by each pair of tracked keywords."""
    return keywords.estimate_audience_overlap(
        read_table(spark, data_dir, "statuses"), read_keywords(spark, data_dir)
    )


def top_hashtags_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an hourly leaderboard of the ten most frequent hashtags in the stream."""
    run = Run(spark, data_dir, "top_hashtags_stream")
    leaderboard = Leaderboard(spark, run.path("leaderboard"))
    leaderboard.start(run.stream(), run.options()).awaitTermination()
    return leaderboard.table.read()


def approx_heavy_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stream's heavy-hitter hashtags (about 0.5% or more of all occurrences) using fixed-size state."""
    run = Run(spark, data_dir, "approx_heavy_hashtags")
    heavy_hitters = HashtagHeavyHitters(spark, run.path("summary"))
    heavy_hitters.start(run.stream(), run.options()).awaitTermination()
    return heavy_hitters.frequent()


def hashtag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly spikes in hashtag usage relative to the preceding day."""
    return hashtags.detect_bursts(read_posts(spark, data_dir))


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashtag pairs that co-occur in at least three posts, with their lift."""
    return hashtags.find_tag_pairs(read_posts(spark, data_dir))


def hashtag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of co-occurring hashtags as candidates for new keyword files."""
    return hashtags.detect_communities(read_posts(spark, data_dir))


def hashtag_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate replies, retweets and favorites per hashtag, using a schema that expects them as top-level fields."""
    return hashtags.aggregate_engagement(
        read_table(spark, data_dir, "json_messages"), POST_WITH_ENGAGEMENT
    )
