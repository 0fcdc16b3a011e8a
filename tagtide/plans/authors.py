"""Plans for author profiles, activity and conversations."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.jobs import authors as author_jobs
from tagtide.plans.run import Run
from tagtide.reports import authors, campaigns, conversations
from tagtide.sinks.tables import Table
from tagtide.sources.tables import read_posts, read_table, scan_table
from tagtide.workspace import make_scratch_path


def upsert_author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each author's latest profile from the stream into a table.

    Totals are kept in streaming state and upserted as absolute values, so reprocessing a batch is idempotent.
    """
    run = Run(spark, data_dir, "upsert_author_profiles")
    return run.upserted(author_jobs.newest_profiles(run.stream()), ["user_id"])


def author_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the stream by author, with a 30-minute inactivity gap."""
    run = Run(spark, data_dir, "author_sessions_stream")
    return author_jobs.sessions(
        run.upserted(author_jobs.activity_slots(run.stream()), ["user_id", "slot"])
    )


def flood_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert an alert for each window of the stream in which an account wrote five or more posts."""
    run = Run(spark, data_dir, "flood_alerts_stream")
    return run.upserted(
        author_jobs.flood_alerts(run.stream()), ["window_start", "user_id"]
    )


def author_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's profile versions with their validity periods."""
    return authors.profile_history(read_posts(spark, data_dir))


def follower_growth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's day-over-day follower growth."""
    return authors.follower_growth(read_posts(spark, data_dir))


def top_authors_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active authors per user language in the JSON topic."""
    return authors.most_active_authors(read_table(spark, data_dir, "json_messages"))


def approx_follower_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of follower counts per user language, for tuning thresholds."""
    return authors.follower_quantiles(read_table(spark, data_dir, "json_messages"))


def approx_rolling_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, three-day and cumulative distinct authors per language from stored daily sketches."""
    daily_sketches = authors.daily_author_sketches(
        scan_table(spark, data_dir, "statuses")
    )
    sketch_table = Table(
        spark, make_scratch_path(spark, "approx_rolling_authors"), daily_sketches.schema
    )
    sketch_table.append(daily_sketches)
    return authors.rolling_distinct_authors(sketch_table.read())


def reply_thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post with its reply thread root, depth and thread size."""
    return conversations.build_reply_threads(read_posts(spark, data_dir))


def author_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank in the reply graph."""
    return conversations.compute_influence(read_posts(spark, data_dir))


def reply_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of accounts in the reply graph."""
    return conversations.find_reply_components(read_posts(spark, data_dir))


def hashtag_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace how each hashtag spread between accounts through replies."""
    return conversations.trace_tag_cascades(read_posts(spark, data_dir))


def copied_text_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of duplicate text from three or more accounts, with posts at most 7 minutes apart."""
    return campaigns.find_duplicate_text_runs(read_posts(spark, data_dir))
