"""Plans that build the dashboard tables."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.reports import dashboard
from tagtide.sources.tables import read_posts, read_table, scan_table


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the search index into a cube by day, language and follower bucket."""
    return dashboard.post_cube(scan_table(spark, data_dir, "indexed_posts"))


def geo_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts in the delimited topic per one-degree grid cell, for a heat map."""
    return dashboard.aggregate_geo_grid(
        read_table(spark, data_dir, "delimited_messages")
    )


def language_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate account language settings against post languages."""
    return dashboard.language_matrix(read_posts(spark, data_dir))


def resolve_post_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts and authors per town, falling back to the author's profile location if a post has no place."""
    return dashboard.town_counts(read_posts(spark, data_dir))
