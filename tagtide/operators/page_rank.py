"""Weighted PageRank with a per-node error bound.

At the fixed point, all nodes have the same base score (the teleportation term, which does not come from edges).
Scores are monotonic in the base scores, so once those agree within a tolerance, each score is accurate to it too.
Closed cycles converge slowest and are accelerated by the power extrapolation of Haveliwala et al. (2003).
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, explode, lit, when

from tagtide.functions.columns import alias_columns
from tagtide.operators.skew import skew_join
from tagtide.workspace import materialize, materialize_with_metrics

# The value is arbitrary because the final scores are normalized to sum to 1.
_BASE_SCORE = 1.0

_ITERATIONS_PER_PASS = 6
_PASSES_PER_EXTRAPOLATION = 3


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.009
) -> DataFrame:
    """Compute ``score`` and ``incoming`` weight per ``node`` from (``source``, ``target``, ``weight``) edges.

    Dangling nodes distribute their score to all nodes. Scores sum to 1, and each is within the relative
    ``tolerance`` of its fixed point.
    """
    if not 0 < damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie between 0 and 1, and the tolerance above 0")
    edges = materialize(edges.filter(col("weight") > 0))
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    links = materialize(_build_transition_links(edges, nodes, damping))

    scores = nodes.withColumn("score", lit(_BASE_SCORE / (1 - damping)))
    for pass_number in count(1):
        scores = scores.select("node", "score", col("score").alias("at_start"))
        for _ in range(_ITERATIONS_PER_PASS):
            scores = _propagate_scores(links, scores)

        # The last iteration gives the implied base of the previous scores, so check and return those scores.
        implied_base = col("previous") - col("score") + _BASE_SCORE
        scores, metrics = materialize_with_metrics(
            scores,
            settled=F.max(implied_base) <= F.min(implied_base) * (1 + tolerance),
            mean_base=avg(implied_base),
            total=F.sum("previous"),
        )
        if metrics["settled"] or metrics["total"] is None:
            break
        if pass_number % _PASSES_PER_EXTRAPOLATION == 0:
            scores = _extrapolate(scores, damping)
        scores = scores.withColumn(
            "score", col("score") * _BASE_SCORE / metrics["mean_base"]
        )

    ranks = scores.select(
        "node", (col("previous") / lit(metrics["total"])).alias("score")
    )
    incoming_weights = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("incoming")
    )
    return ranks.join(incoming_weights, "node", "left").fillna(0, ["incoming"])


def _build_transition_links(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Compute each edge's damped transition probability as ``share``.

    A zero-weight self-loop keeps each node present in every iteration and carries its earlier scores forward.
    """
    outgoing_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transition_weight = damping * col("weight") / col("outgoing")
    return (
        skew_join(edges, outgoing_weights, ["source"])
        .select("source", "target", transition_weight.alias("share"))
        .unionByName(
            nodes.select(*alias_columns(source="node", target="node", share=lit(0.0)))
        )
    )


def _propagate_scores(links: DataFrame, scores: DataFrame) -> DataFrame:
    """Run one power iteration, retaining each node's ``previous`` and ``at_start`` scores."""
    is_self_loop = col("source") == col("target")
    return (
        skew_join(links, scores.withColumnRenamed("node", "source"), ["source"])
        .groupBy(col("target").alias("node"))
        .agg(
            (F.sum(col("share") * col("score")) + _BASE_SCORE).alias("score"),
            F.max(when(is_self_loop, col("score"))).alias("previous"),
            F.max(when(is_self_loop, col("at_start"))).alias("at_start"),
        )
    )


def _extrapolate(scores: DataFrame, damping: float) -> DataFrame:
    """Apply power extrapolation to cancel the error term that decays only at the damping rate.

    Skipped if the worst-case error growth could undo the convergence of recent passes.
    """
    decay = damping**_ITERATIONS_PER_PASS
    max_error_growth = 2 * decay**_PASSES_PER_EXTRAPOLATION / (1 - decay)
    if max_error_growth > 0.5:
        return scores
    return scores.withColumn(
        "score", (col("score") - decay * col("at_start")) / (1 - decay)
    )
