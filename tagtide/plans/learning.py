"""Plans for model training and scoring. Models and evaluation reports go to each run's directory and the log."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.models import (
    author_segments,
    bots,
    post_keywords,
    retweets,
    tag_recommendations,
    themes,
    volume_forecast,
)
from tagtide.models.training import ModelDirectory
from tagtide.plans.run import Run
from tagtide.sinks.tables import Table
from tagtide.sources.tables import read_keywords, read_posts, read_table, stream_files
from tagtide.streaming.runner import start_stream
from tagtide.workspace import cached, materialize, make_scratch_path


def classify_automated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on labeled accounts and predict each author's probability of being a bot."""
    model_dir = ModelDirectory(
        spark, make_scratch_path(spark, "classify_automated_accounts")
    )
    labels = read_table(spark, data_dir, "account_labels")
    examples = materialize(bots.build_examples(read_posts(spark, data_dir), labels))
    model_dir.save(bots.train(examples))
    predictions = materialize(bots.score(model_dir.load(), examples))
    model_dir.report(bots.quality(predictions))
    return predictions


def predict_post_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each post's tracked keyword from its text, scoring the stream with a saved model."""
    run = Run(spark, data_dir, "predict_post_keyword", ["statuses"])
    model_dir = ModelDirectory(spark, run.path("training"))
    examples = post_keywords.examples(
        read_posts(spark, data_dir), read_keywords(spark, data_dir)
    )
    post_table = Table(spark, run.path("posts"), examples.schema)
    post_table.append(examples)
    post_keywords.train(post_table.read()).write.parquet(f"{model_dir.path}/model")

    model = spark.read.parquet(f"{model_dir.path}/model")
    prediction_table = Table(
        spark, run.path("scored"), post_keywords.score(model, post_table.read()).schema
    )

    def score_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            prediction_table.append(post_keywords.score(model, batch_df), batch_id)

    start_stream(
        stream_files(spark, post_table.path, post_table.schema),
        score_batch,
        run.options(),
    ).awaitTermination()
    model_dir.report(post_keywords.quality(prediction_table.read()))
    return prediction_table.read()


def predict_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each post's log-transformed retweet count."""
    model_dir = ModelDirectory(spark, make_scratch_path(spark, "predict_retweets"))
    examples = materialize(retweets.examples(read_posts(spark, data_dir)))
    model = retweets.train(examples)
    model_dir.save(model)
    predictions = materialize(retweets.score(model, examples))
    model_dir.report(retweets.quality(predictions))
    return predictions


def forecast_language_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the last day's hourly post counts per language with a forecast from the preceding days."""
    return volume_forecast.forecast_last_day(read_posts(spark, data_dir))


def cluster_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster authors into six segments by audience and activity, and save the centroids."""
    output_dir = make_scratch_path(spark, "cluster_authors")
    features = materialize(
        author_segments.build_author_features(read_posts(spark, data_dir))
    )
    assignments = author_segments.assign_segments(features)
    author_segments.compute_segment_centroids(assignments).write.parquet(
        f"{output_dir}/centres"
    )
    return assignments


def recommend_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five hashtags per author, holding out the last day for evaluation."""
    train_df, test_df = tag_recommendations.split_tag_uses(read_posts(spark, data_dir))
    recommendations = materialize(tag_recommendations.recommend(train_df))
    model_dir = ModelDirectory(spark, make_scratch_path(spark, "recommend_hashtags"))
    model_dir.report(tag_recommendations.hit_rate(recommendations, train_df, test_df))
    return recommendations


def discover_post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover themes in the JSON topic's posts and return each theme's top terms and daily share of posts."""
    return themes.discover_daily_themes(read_table(spark, data_dir, "json_messages"))
