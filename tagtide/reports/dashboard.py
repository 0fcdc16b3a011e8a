"""Aggregate metrics for the dashboard."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    grouping_id,
    isnotnull,
    lit,
    lower,
    mode,
    nullif,
    regexp_replace,
    trim,
    when,
    zeroifnull,
)

from tagtide.functions.columns import alias_columns
from tagtide.functions.records import parse_geo_location
from tagtide.functions.text import UNDETERMINED_LANGUAGE, base_language
from tagtide.functions.times import utc_date
from tagtide.operators.decoding import decode_valid_records
from tagtide.operators.ranking import first_per_key, last_per_key
from tagtide.operators.skew import skew_join
from tagtide.schemas import LOG_ORDER, NO_REPLY
from tagtide.workspace import materialize

_DIMENSIONS = ("post_day", "lang", "follower_band")


def post_cube(indexed_posts: DataFrame) -> DataFrame:
    """Build a metrics cube by day, language and follower band from each post's latest document.

    ``rolled_up`` is a bitmask of the rolled-up dimensions, which distinguishes subtotals from groups with null keys.
    Posts are pre-aggregated per author, so the cube's eight grouping sets expand author rows rather than post rows.
    """
    followers = col("author.followers_count")
    follower_band = when(followers > 100, "over_100").when(
        followers <= 100, "up_to_100"
    )
    engagement_cols = ("replies", "retweets", "favorites")
    return (
        last_per_key(indexed_posts, ["tweet_id"], ["indexed_at", "doc_key"])
        .withColumns(
            {"post_day": utc_date("created_at"), "follower_band": follower_band}
        )
        .groupBy(*_DIMENSIONS, "user_id")
        .agg(
            count("*").alias("posts"),
            count_if(col("in_reply_to_status_id") != NO_REPLY).alias("replies"),
            F.sum(zeroifnull("retweet_count")).alias("retweets"),
            F.sum(zeroifnull("favorite_count")).alias("favorites"),
        )
        .cube(*_DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            count_distinct("user_id").alias("authors"),
            *(F.sum(name).alias(name) for name in ("posts", *engagement_cols)),
        )
        .select("rolled_up", *_DIMENSIONS, "posts", "authors", *engagement_cols)
    )


def aggregate_geo_grid(delimited_messages: DataFrame) -> DataFrame:
    """Return post and author counts and the top language per one-degree grid cell, from each post's latest record.

    Out-of-range coordinates are excluded, as is (0, 0), which devices report when they have no position.
    """
    point = parse_geo_location("geo_location", _to_half_degree)
    latitude = point["latitude"]
    longitude = point["longitude"]
    return (
        last_per_key(decode_valid_records(delimited_messages), ["tweet_id"], LOG_ORDER)
        .filter(latitude.between(-90, 90) & longitude.between(-180, 180))
        .filter((latitude != 0) | (longitude != 0))
        .groupBy(
            floor(latitude).cast("int").alias("cell_lat"),
            floor(longitude).cast("int").alias("cell_lon"),
        )
        .agg(
            count("*").alias("posts"),
            count_distinct("user_id").alias("authors"),
            mode("language", deterministic=True).alias("top_language"),
        )
    )


def language_matrix(posts: DataFrame) -> DataFrame:
    """Count posts and authors for each combination of account language and post language."""
    user_lang = col("user_lang")
    post_lang = col("post_lang")
    both_known = (user_lang != UNDETERMINED_LANGUAGE) & (
        post_lang != UNDETERMINED_LANGUAGE
    )
    user_lang_total = F.sum("posts").over(Window.partitionBy(user_lang))
    language_cols = alias_columns(
        user_lang=base_language("author.lang"), post_lang=base_language("lang")
    )
    return (
        posts.groupBy(*language_cols)
        .agg(count("*").alias("posts"), count_distinct("user_id").alias("authors"))
        .withColumn("post_share", col("posts") / user_lang_total)
        .withColumn("mismatch", both_known & (user_lang != post_lang))
    )


def town_counts(posts: DataFrame) -> DataFrame:
    """Count posts and authors per geotagged place, grouping unmatched posts under null.

    For a post without a geotag, the author's location is matched case-insensitively against ``name`` or
    ``name, country``. Ambiguous matches resolve to the place with the most geotagged posts.
    """

    def normalize_location(text: Column | str) -> Column:
        return nullif(lower(trim(text)), lit(""))

    is_geotagged = isnotnull("place.name") & isnotnull("place.country_code")
    location_cols = alias_columns(
        place=when(is_geotagged, col("place")),
        spelling=when(~is_geotagged, normalize_location("author.location")),
    )
    counts = materialize(posts.groupBy(*location_cols, "user_id").count())

    full_name = concat_ws(", ", "place.name", "place.country_code")
    place_lookup = (
        counts.dropna(subset=["place"])
        .groupBy("place")
        .agg(F.sum("count").alias("tagged"))
        .withColumn(
            "spelling",
            explode(
                array(normalize_location("place.name"), normalize_location(full_name))
            ),
        )
        .transform(
            first_per_key,
            ["spelling"],
            [desc("tagged"), "place.country_code", "place.name"],
        )
        .select("spelling", col("place").alias("home"))
    )
    resolved_place = coalesce("place", "home")
    return (
        skew_join(counts, place_lookup, ["spelling"], "left")
        .groupBy(
            *alias_columns(
                place_name=resolved_place["name"],
                country_code=resolved_place["country_code"],
            )
        )
        .agg(
            F.sum("count").alias("posts"),
            F.sum(when(isnotnull("place"), col("count")).otherwise(0)).alias(
                "geotagged_posts"
            ),
            count_distinct("user_id").alias("authors"),
        )
    )


def _to_half_degree(decimal: Column) -> Column:
    """Replace a nonzero fractional part with .5, which is exact as a double and stays in the same grid cell."""
    return regexp_replace(decimal, r"\.0*+[1-9]\d*+", ".5")
