"""Predict a post's retweet count from features available at posting time."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    octet_length,
    sqrt,
    when,
)

from tagtide.functions.columns import alias_columns
from tagtide.functions.text import client_name, normalize_feed_hashtags
from tagtide.functions.times import DAY, elapsed_units, utc_hour_of_day
from tagtide.models.training import (
    TEST,
    TRAIN,
    constant_model,
    fit_on_features,
    filter_split,
    log_count,
    with_split,
)

_CATEGORY_BUCKETS = 128
_TAG_BUCKETS = 128


def _numeric_features() -> dict[str, Column]:
    def to_indicator(condition: Column) -> Column:
        return when(condition, 1.0).otherwise(0.0)

    log_followers = log_count("author.followers_count")
    return {
        "followers": log_followers,
        "followers_squared": log_followers * log_followers,
        "followers_unknown": to_indicator(col("author.followers_count").isNull()),
        "friends": log_count("author.friends_count"),
        "favourites": log_count("author.favourites_count"),
        "statuses": log_count("author.statuses_count"),
        "age_days": log_count(elapsed_units("author.created_at", "created_at", DAY)),
        "is_reply": to_indicator(col("in_reply_to_status_id").isNotNull()),
        "has_link": to_indicator(col("text").contains("://")),
        "has_mention": to_indicator(col("text").contains("@")),
        "asks": to_indicator(col("text").contains("?")),
        "tag_count": log_count(array_size("hashtags")),
        "text_length": log_count(octet_length("text")),
    }


def examples(posts: DataFrame) -> DataFrame:
    """Build each post's features, data split and ``label``, which is ``ln(1 + retweet_count)`` for valid counts."""
    features = alias_columns(
        **_numeric_features(),
        client=client_name("client"),
        hour=utc_hour_of_day("created_at").cast("string"),
        tags=normalize_feed_hashtags("hashtags"),
        label=when(col("retweet_count") >= 0, log1p("retweet_count")),
    )
    return with_split(
        posts.select("status_id", "retweet_count", *features), "status_id", "label"
    )


def train(posts: DataFrame) -> PipelineModel:
    """Fit a ridge regression on the training split. There are few enough features to solve it in a single pass."""
    train_df = filter_split(posts, TRAIN)
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return constant_model("prediction", f"double({min_label or 0})")
    feature_stages = [
        FeatureHasher(
            inputCols=["client", "hour"],
            outputCol="category_vector",
            numFeatures=_CATEGORY_BUCKETS,
        ),
        HashingTF(
            inputCol="tags",
            outputCol="tag_vector",
            numFeatures=_TAG_BUCKETS,
            binary=True,
        ),
        VectorAssembler(
            inputCols=[*_numeric_features(), "category_vector", "tag_vector"],
            outputCol="features",
        ),
    ]
    return fit_on_features(
        feature_stages, LinearRegression(solver="normal", regParam=0.005), train_df
    )


def score(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """Predict ``ln(1 + retweet_count)`` for each post as ``predicted_log``."""
    predicted_log = greatest("prediction", lit(0.0)).alias("predicted_log")
    return model.transform(posts).select(
        "status_id", "data_split", "retweet_count", predicted_log
    )


def quality(scored: DataFrame) -> DataFrame:
    """Compute test RMSE for the model and for a baseline that predicts the training mean."""
    actual_log = log1p("retweet_count")
    test_df = filter_split(scored, TEST).withColumn(
        "mean", filter_split(scored, TRAIN).agg(avg(actual_log)).scalar()
    )
    return test_df.agg(
        count("*").alias("test_posts"),
        sqrt(avg((actual_log - col("predicted_log")) ** 2)).alias("error"),
        sqrt(avg((actual_log - col("mean")) ** 2)).alias("baseline_error"),
    )
