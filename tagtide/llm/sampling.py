"""Deterministic, size-bounded sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    greatest,
    length,
    lit,
    pmod,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from tagtide.llm.tasks import text_or_empty

_HASH_RANGE = 2**63


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the smallest ``doc_id`` hashes, or all rows if there are fewer.

    A hash threshold first reduces the input to about ``2 * limit`` rows in total. Otherwise every task would send
    ``limit`` rows to the final sort.
    """
    id_hash = shiftrightunsigned(xxhash64("doc_id"), 1)
    threshold = min(
        _HASH_RANGE * (2 * limit + 100) // max(df.count(), 1), _HASH_RANGE - 1
    )
    return df.filter(id_hash <= threshold).orderBy(id_hash, *df.columns).limit(limit)


def sample_passages(docs: DataFrame, limit: int, max_chars: int) -> list[str]:
    """Sample up to ``limit`` passages of at most ``max_chars``, one per document, at offsets set by the text hash."""
    sampled_ids = bounded_sample(docs.select("doc_id"), limit)
    texts = docs.join(broadcast(sampled_ids), "doc_id", "left_semi").select(
        text_or_empty().alias("text")
    )
    n_offsets = greatest(length("text") - max_chars, lit(0)) + 1
    passage = substring(
        "text", pmod(xxhash64("text"), n_offsets).cast("int") + 1, max_chars
    )
    passages = (
        texts.select(passage.alias("passage")).orderBy(xxhash64("passage")).limit(limit)
    )
    return [row.passage for row in passages.collect()]
