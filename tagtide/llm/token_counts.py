"""Exact token counts, with large documents encoded in parallel as overlapping chunks.

Splitting a text changes the tokens near the split, so adjacent chunks overlap and are merged at a word start that
both share and that is far enough from either chunk edge to be unaffected. Correctness follows by induction: the left
chunk is correct up to the merge point, so the full text also starts a word there, and from a word start onward the
right chunk encodes identically to the full text. If an overlap has no merge point, for example inside a very long
word, it is widened until it has one.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    every,
    isnotnull,
    isnull,
    lead,
    map_keys,
    octet_length,
    sha2,
    try_element_at,
    unhex,
    when,
)

from tagtide.llm.arrays import Texts
from tagtide.llm.tasks import slices, text_or_empty, apply_text_kernel
from tagtide.llm.word_encoders import EncodedWords, load_word_encoder
from tagtide.operators.basic import union_all
from tagtide.operators.skew import skew_join
from tagtide.workspace import materialize

_OVERLAP_GROWTH_FACTOR = 8
_MIN_STRIDE_IN_OVERLAPS = 4
_BOUNDARIES_TYPE = pa.map_(pa.int64(), pa.int64())
_CHUNK_ARROW_TYPE = pa.struct(
    [("n_tokens", pa.int64()), ("head", _BOUNDARIES_TYPE), ("tail", _BOUNDARIES_TYPE)]
)
_CHUNK_SCHEMA = "n_tokens bigint, head map<bigint, bigint>, tail map<bigint, bigint>"


def count_tokens(
    docs: DataFrame,
    tokenizer: bytes,
    chunk_chars: int = 16_384,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens``, matching the tokenizer library's count for the full text.

    ``tokenizer`` is the content of a tokenizers or sentencepiece file. No special tokens are added and nothing is
    truncated. Chunks start every ``chunk_chars`` code points, with an initial overlap of ``overlap_chars``; neither
    parameter affects the result.

    Null and empty texts have zero tokens. Each input row produces one output row regardless of its id, and
    duplicate large texts are encoded only once. Other columns are ignored.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunks and overlaps must not be empty")
    encoder = docs.sparkSession.sparkContext.broadcast(load_word_encoder(tokenizer))
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    is_large = octet_length("text") > chunk_chars + overlap_chars
    digest = unhex(sha2("text", 256))

    def count_unchunked(batch: Texts) -> pa.Array:
        return pa.array(
            [words.n_tokens for words in encoder.value.encode(batch)], pa.int64()
        )

    inputs = texts.select(
        "doc_id",
        octet_length("text").cast("bigint").alias("n_bytes"),
        when(is_large, digest).alias("digest"),
        when(~is_large, col("text")).alias("text"),
    )
    doc_counts = materialize(
        apply_text_kernel(inputs, "n_tokens", count_unchunked, "bigint").drop("text")
    )
    large_texts = texts.filter(is_large).select(digest.alias("digest"), "text")
    counts_by_digest = _count_tokens_chunked(
        large_texts, encoder, chunk_chars, overlap_chars
    )
    large_doc_counts = skew_join(
        doc_counts.drop("n_tokens"), counts_by_digest, ["digest"]
    )
    return (
        doc_counts.filter(isnull("digest")).unionByName(large_doc_counts).drop("digest")
    )


def _count_tokens_chunked(
    texts: DataFrame, encoder: Broadcast, stride: int, overlap: int
) -> DataFrame:
    """Return ``n_tokens`` per ``digest``, retrying with a wider overlap when chunks cannot be merged.

    The loop always terminates because every text eventually fits in a single chunk.
    """
    completed, pending = [], texts
    while True:
        stride = max(stride, _MIN_STRIDE_IN_OVERLAPS * overlap)
        counts = materialize(
            _merge_chunk_counts(_encode_chunks(pending, encoder, stride, overlap))
        )
        completed.append(counts.filter(isnotnull("n_tokens")))
        failed = counts.filter(isnull("n_tokens"))
        if failed.isEmpty():
            return union_all(completed)
        pending = texts.join(failed, "digest", "left_semi")
        overlap = overlap * _OVERLAP_GROWTH_FACTOR


def _encode_chunks(
    texts: DataFrame, encoder: Broadcast, stride: int, overlap: int
) -> DataFrame:
    """Split texts into chunks and count the tokens in each.

    ``head`` and ``tail`` map each safe word start in the chunk's overlaps to the number of preceding tokens.
    """

    def get_boundaries(words: EncodedWords, overlap_start: int) -> dict[int, int]:
        offsets = words.offsets - overlap_start
        margin = encoder.value.reach
        is_safe = (offsets >= margin) & (offsets < overlap - margin)
        return dict(
            zip(
                offsets[is_safe].tolist(),
                words.tokens_before[is_safe].tolist(),
                strict=True,
            )
        )

    def encode(batch: Texts) -> pa.Array:
        encoded = encoder.value.encode(batch)
        return pa.array(
            [
                (
                    words.n_tokens,
                    get_boundaries(words, 0),
                    get_boundaries(words, stride),
                )
                for words in encoded
            ],
            _CHUNK_ARROW_TYPE,
        )

    chunks = texts.mapInArrow(
        partial(_split_into_chunks, stride, overlap),
        "digest binary, index bigint, text string",
    ).distinct()
    return apply_text_kernel(chunks, "chunk", encode, _CHUNK_SCHEMA).select(
        "digest", "index", "chunk.*"
    )


def _split_into_chunks(
    stride: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slices(batch["text"]):
            chunks = [
                {
                    "digest": row["digest"],
                    "index": index,
                    "text": row["text"][start : start + stride + overlap],
                }
                for row in batch[row_slice].to_pylist()
                for index, start in enumerate(
                    range(0, max(len(row["text"]) - overlap, 1), stride)
                )
            ]
            yield pa.RecordBatch.from_pylist(chunks)


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum the token counts between merge points. The total is null if any overlap has no shared word start."""
    next_head = lead("head").over(Window.partitionBy("digest").orderBy("index"))
    merge_point = array_min(array_intersect(map_keys("tail"), map_keys("next_head")))
    net_tokens = try_element_at("tail", merge_point) - try_element_at(
        "next_head", merge_point
    )
    chunk_tokens = when(isnull("next_head"), col("n_tokens")).otherwise(net_tokens)
    total = when(every(chunk_tokens.isNotNull()), F.sum(chunk_tokens))
    return (
        chunks.withColumn("next_head", next_head)
        .groupBy("digest")
        .agg(total.alias("n_tokens"))
    )
