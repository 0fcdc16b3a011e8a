"""Predict a post's tracked keyword from its words, so that untagged posts can be routed."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    get,
    lit,
    log1p,
    mode,
    octet_length,
    size,
    struct,
    when,
)

from tagtide.functions.columns import with_pushdown_barrier, alias_columns
from tagtide.functions.text import text_tags, words
from tagtide.models.training import TEST, TRAIN, filter_split, with_split
from tagtide.operators.skew import salt, skew_join
from tagtide.operators.tracking import Keywords
from tagtide.workspace import materialize_with_metrics

# Sentinel word added to every post during scoring, so posts with no known words get the most frequent keyword.
_ANY_WORD = ""

# Target text size per block. Blocks shrink once a word exceeds the keyword threshold, which also bounds their weights.
_BLOCK_BYTES = 2**24
_KEYWORDS_PER_BLOCK = 64
# Number of weights and scores that a task processes per batch.
_STEP_VALUES = 2**18


def examples(posts: DataFrame, keywords: Keywords) -> DataFrame:
    """Return posts with non-null text, labelled with their ``keyword`` if they have exactly one tracked tag."""
    label = when(size("tracked") == 1, get("tracked", 0))
    return (
        posts.dropna(subset=["text"])
        .withColumn("tags", with_pushdown_barrier(text_tags("text")))
        .transform(keywords.with_tracked, "tags")
        .select("status_id", "text", label.alias("keyword"))
        .transform(with_split, "status_id", "keyword")
    )


def train(posts: DataFrame) -> DataFrame:
    """Fit complement naive Bayes on the words of the training split. Hashtags are excluded to avoid label leakage.

    The model is a DataFrame with one row per observed (``word``, ``keyword``) pair, so it scales to any number of
    words and keywords. A keyword's score is the sum of ``lift`` over the matching rows, plus its ``cost`` for each
    in-vocabulary word in the post.
    """
    train_df = filter_split(posts, TRAIN)
    occurrences = train_df.select(
        "keyword", explode(array_distinct(words("text"))).alias("word")
    )
    pair_counts, totals = materialize_with_metrics(
        occurrences.groupBy("word", "keyword").count(),
        smoothed=F.sum("count") + count_distinct("word"),
    )
    word_counts = pair_counts.groupBy("word").agg(F.sum("count").alias("uses"))
    costs = pair_counts.groupBy("keyword").agg(
        log1p(-F.sum("count") / lit(totals["smoothed"])).alias("cost")
    )
    lift = -log1p(-col("count") / (col("uses") + 1))
    weights = skew_join(pair_counts, word_counts, ["word"]).select(
        "word", "keyword", lift.alias("lift")
    )
    majority_keyword = mode("keyword", deterministic=True)
    fallback = train_df.agg(
        *alias_columns(word=lit(_ANY_WORD), keyword=majority_keyword, lift=lit(0.0))
    )
    return skew_join(weights.unionByName(fallback), costs, ["keyword"], "left").fillna(
        0, ["cost"]
    )


def score(model: DataFrame, posts: DataFrame) -> DataFrame:
    """Return the ``predicted`` keyword per post in a table or batch: the top-scoring one that shares a word with it.

    Common words co-occur with nearly every keyword, so there are too many (post, keyword) pairs to shuffle. Instead,
    posts are partitioned into blocks, and each block receives the weights of its distinct words once.
    """
    block_id = salt("status_id", salts=_block_count(model, posts))
    texts = posts.dropna(subset=["status_id"]).select(
        "status_id",
        *alias_columns(
            block=block_id, words=array_union(words("text"), array(lit(_ANY_WORD)))
        ),
    )
    block_words = texts.select(
        *alias_columns(for_block="block", word=explode("words"))
    ).distinct()
    word_weights = model.groupBy("word").agg(
        collect_list(struct("keyword", "cost", "lift")).alias("weights")
    )
    predictions = _predict_keywords(
        texts, skew_join(block_words, word_weights, ["word"])
    )
    return posts.select("status_id", "data_split", "keyword").join(
        predictions, "status_id"
    )


def _block_count(model: DataFrame, posts: DataFrame) -> int:
    """Return the number of blocks needed to use all cores and fit each block and its weights in task memory."""
    (text_bytes,) = posts.agg(F.sum(octet_length("text"))).first()
    (max_keywords_per_word,) = model.groupBy("word").count().agg(F.max("count")).first()
    min_blocks = (
        (text_bytes or 0)
        / _BLOCK_BYTES
        * max((max_keywords_per_word or 0) / _KEYWORDS_PER_BLOCK, 1)
    )
    return max(
        math.ceil(min_blocks), posts.sparkSession.sparkContext.defaultParallelism
    )


def _predict_keywords(texts: DataFrame, weights: DataFrame) -> DataFrame:
    """Predict keywords by summing each post's word weights within its block. Break ties by ascending keyword."""

    # A nested function is serialized with the job, so executors do not need this package installed.
    def predict_block(posts: pa.Table, vocab: pa.Table) -> pa.Table:
        posts = posts.sort_by("status_id")
        entries = pa.table(pc.list_flatten(vocab["weights"]))
        keywords = pc.unique(entries["keyword"]).sort()
        keyword_ids = pc.index_in(entries["keyword"], keywords).to_numpy()
        lifts = entries["lift"].to_numpy()
        costs = np.zeros(len(keywords))
        costs[keyword_ids] = entries["cost"].to_numpy()
        entry_counts = pc.list_value_length(vocab["weights"]).to_numpy()
        end_offsets = np.cumsum(entry_counts)
        has_cost = pc.not_equal(vocab["word"], _ANY_WORD).to_numpy()

        vocab_indices = pc.index_in(pc.list_flatten(posts["words"]), vocab["word"])
        status_ids = (
            posts["status_id"]
            .take(pc.list_parent_indices(posts["words"]))
            .filter(vocab_indices.is_valid())
        )
        _, post_starts, rows = np.unique(
            status_ids.to_numpy(), return_index=True, return_inverse=True
        )
        word_ids = vocab_indices.drop_null().to_numpy()
        batch_ids = (
            np.cumsum(np.bincount(rows, entry_counts[word_ids]) + len(keywords))
            // _STEP_VALUES
        )
        splits = post_starts[np.flatnonzero(np.diff(batch_ids, prepend=-1))]

        predicted_ids = np.zeros(len(post_starts), np.int64)
        for start, batch_words, batch_rows in zip(
            rows[splits],
            np.split(word_ids, splits)[1:],
            np.split(rows, splits)[1:],
            strict=True,
        ):
            batch_rows = batch_rows - start
            sizes = entry_counts[batch_words]
            entry_indices = np.arange(sizes.sum()) + np.repeat(
                end_offsets[batch_words] - np.cumsum(sizes), sizes
            )
            score_indices = (
                np.repeat(batch_rows * len(keywords), sizes)
                + keyword_ids[entry_indices]
            )
            batch_costs = np.outer(
                np.bincount(batch_rows, has_cost[batch_words]), costs
            ).ravel()
            scores = np.round(
                np.bincount(score_indices, lifts[entry_indices], len(batch_costs))
                + batch_costs,
                9,
            )
            scores[np.bincount(score_indices, minlength=len(batch_costs)) == 0] = (
                -np.inf
            )
            predicted_ids[start : start + batch_rows[-1] + 1] = scores.reshape(
                -1, len(keywords)
            ).argmax(axis=1)
        return pa.table(
            {
                "status_id": status_ids.take(post_starts),
                "predicted": keywords.take(predicted_ids),
            }
        )

    schema = f"status_id {texts.schema['status_id'].dataType.simpleString()}, predicted string"
    return (
        texts.groupBy("block")
        .cogroup(weights.groupBy("for_block"))
        .applyInArrow(predict_block, schema)
    )


def quality(scored: DataFrame) -> DataFrame:
    """Compute test accuracy for the model and for a baseline that predicts the most frequent training keyword."""
    majority_keyword = (
        filter_split(scored, TRAIN).agg(mode("keyword", deterministic=True)).scalar()
    )
    test_df = filter_split(scored, TEST).withColumn("commonest", majority_keyword)
    return test_df.agg(
        count("*").alias("test_posts"),
        avg((col("keyword") == col("predicted")).cast("int")).alias("accuracy"),
        avg((col("keyword") == col("commonest")).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
