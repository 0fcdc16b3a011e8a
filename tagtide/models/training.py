"""Shared utilities for supervised models: train/test splitting and persistence of models and evaluation metrics."""

import logging
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, log1p, when

from tagtide.functions.columns import ColumnOrName, as_column
from tagtide.workspace import cached

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

_log = logging.getLogger(__name__)


def with_split(rows: DataFrame, key: str, label: str) -> DataFrame:
    """Add ``data_split``, holding out 20% of labelled rows by key so that the assignment is stable across runs."""
    split = (
        when(col(label).isNull(), UNLABELLED)
        .when(col(key) % 5 == 0, TEST)
        .otherwise(TRAIN)
    )
    return rows.withColumn("data_split", split)


def filter_split(rows: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split."""
    return rows.filter(col("data_split") == split)


def log_count(count: ColumnOrName) -> Column:
    """Return ``ln(1 + count)``, treating null and negative counts as 0."""
    return log1p(greatest(as_column(count), lit(0)))


def fit_on_features(
    feature_stages: list[Transformer], estimator: Estimator, rows: DataFrame
) -> PipelineModel:
    """Fit an estimator on ``label`` and the ``features`` from ``feature_stages``, cached to avoid recomputation."""
    with cached(
        PipelineModel(feature_stages).transform(rows).select("features", "label")
    ) as features_df:
        return PipelineModel([*feature_stages, estimator.fit(features_df)])


def constant_model(column: str, sql_value: str) -> PipelineModel:
    """Build a model that predicts a constant, as a fallback when the training data is empty or has a constant label."""
    return PipelineModel(
        [SQLTransformer(statement=f"SELECT *, {sql_value} AS {column} FROM __THIS__")]
    )


@dataclass(frozen=True)
class ModelDirectory:
    """A new output directory for the model and evaluation report of one training run."""

    spark: SparkSession
    path: str

    def save(self, model: PipelineModel) -> None:
        """Save the model."""
        model.save(f"{self.path}/model")

    def load(self) -> PipelineModel:
        """Load the saved model."""
        return PipelineModel.load(f"{self.path}/model")

    def report(self, metrics: DataFrame) -> None:
        """Write a single row of evaluation metrics as JSON and log it."""
        metrics.write.json(f"{self.path}/quality", ignoreNullFields=False)
        if _log.isEnabledFor(logging.INFO):
            _log.info(
                "%s: %s",
                self.path,
                self.spark.read.text(f"{self.path}/quality").first().value,
            )
