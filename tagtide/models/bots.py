"""Detect bot accounts from their profiles and posting behaviour."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    lit,
    octet_length,
    struct,
    when,
)

from tagtide.functions.columns import alias_columns
from tagtide.functions.text import client_name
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

_CLIENT_BUCKETS = 512


def _behaviour_features() -> dict[str, Column]:
    """Return the numeric account features. All are fixed-size aggregates, regardless of the account's post count."""

    def fraction_where(condition: Column) -> Column:
        return count_if(condition) / count("*")

    active_hours_mask = bit_or(
        call_function("shiftleft", lit(1), utc_hour_of_day("created_at"))
    )
    return {
        "posts": log_count(count("*")),
        "followers": log_count(F.max("author.followers_count")),
        "friends": log_count(F.max("author.friends_count")),
        "favourites": log_count(F.max("author.favourites_count")),
        "statuses": log_count(F.max("author.statuses_count")),
        "age_days": log_count(
            F.max(elapsed_units("author.created_at", "created_at", DAY))
        ),
        "has_description": fraction_where(col("author.description") != ""),
        "has_url": fraction_where(col("author.url") != ""),
        "has_location": fraction_where(col("author.location") != ""),
        "replies": fraction_where(col("in_reply_to_status_id").isNotNull()),
        "links": fraction_where(col("text").contains("://")),
        "located": fraction_where(col("geo").isNotNull()),
        "tags": log_count(avg(array_size("hashtags"))),
        "text_length": avg(log_count(octet_length("text"))),
        "favorites_received": avg(log_count("favorite_count")),
        "hours_of_day": log_count(bit_count(active_hours_mask)),
    }


def build_examples(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Build one row per author with features, the ``automated`` label if available, and the data split."""
    latest_client = client_name(F.max(struct("created_at", "client"))["client"])
    accounts = posts.groupBy("user_id").agg(
        *alias_columns(**_behaviour_features(), client=latest_client)
    )
    return with_split(accounts.join(labels, "user_id", "left"), "user_id", "automated")


def train(accounts: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the training split. Predict the smoothed base rate if either class is missing."""
    train_df = filter_split(accounts, TRAIN)
    account_count, bot_count = train_df.agg(
        count("*"), count_if(col("automated") == 1)
    ).first()
    if bot_count in (0, account_count):
        return constant_model(
            "score", f"double({(bot_count + 1) / (account_count + 2)})"
        )
    feature_stages = [
        FeatureHasher(
            inputCols=["client"], outputCol="client_vector", numFeatures=_CLIENT_BUCKETS
        ),
        VectorAssembler(
            inputCols=[*_behaviour_features(), "client_vector"], outputCol="features"
        ),
    ]
    labelled_df = train_df.withColumn("label", (col("automated") == 1).cast("double"))
    classifier = LogisticRegression(regParam=0.02, maxIter=25, tol=1e-4)
    return fit_on_features(feature_stages, classifier, labelled_df)


def score(model: PipelineModel, accounts: DataFrame) -> DataFrame:
    """Predict the probability that each account is a bot."""
    scored = model.transform(accounts)
    if "probability" in scored.columns:
        scored = scored.withColumn("score", vector_to_array("probability")[1])
    return scored.select("user_id", "data_split", "automated", "score")


def quality(scored: DataFrame) -> DataFrame:
    """Compute the account count, accuracy and ROC AUC on the test split."""
    test_df = filter_split(scored, TEST)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="automated"
    )
    is_correct = (col("score") >= 0.5) == (col("automated") == 1)
    has_both_classes = F.min("automated") != F.max("automated")
    metrics = alias_columns(
        test_accounts=count("*"),
        accuracy=avg(is_correct.cast("int")),
        roc_area=when(has_both_classes, evaluator.evaluate(test_df)),
    )
    return test_df.agg(*metrics)
