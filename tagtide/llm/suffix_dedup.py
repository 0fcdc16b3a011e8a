"""Exact substring deduplication across documents, using a partitioned suffix array.

A global suffix array is eight times the size of the corpus and does not fit on one machine. Suffixes are therefore
partitioned into *buckets* by the anchor of their leading bytes, which co-locates matching suffixes, and each bucket
is sorted independently. Documents remain in *shards* of a few megabytes. Each exchange sends one packed row per
shard-bucket pair:

1. Shards emit their distinct anchors, and buckets return those that occur in multiple shards. Suffixes with any
   other anchor can only match within their own shard, so most text is never shuffled to a bucket.
2. Shards emit each distinct candidate segment with the earliest document that contains it. Buckets sort the
   suffixes by bucket-pointer refinement and return the windows that also occur in an earlier document.
3. Shards remove those windows.

A passage that occurs in millions of documents is sent only once per shard. To handle skew, a hot anchor whose
segments could overload a bucket is flagged as ``crowded``, and its windows are partitioned individually by a hash of
their full content.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from tagtide.llm import anchors, compression
from tagtide.llm.arrays import (
    Texts,
    run_start_mask,
    sizes_to_indices,
    to_list_array,
    sizes_to_offsets,
    to_struct_array,
)
from tagtide.llm.bucket_pointers import rank_prefixes
from tagtide.llm.sampling import sample_passages
from tagtide.llm.tasks import prepare_workers
from tagtide.session import parallelism

_MESSAGE_SCHEMA = "shard int, bucket int, records binary"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start bigint, end bigint>>, kept binary"

# Layouts of the records packed into messages. An anchor is identified by its bucket plus 32 more bits of its hash.
_ANCHOR_COUNT_DTYPE = np.dtype([("anchor", "<u4"), ("uses", "u1")])
_SHARED_ANCHOR_DTYPE = np.dtype([("anchor", "<u4"), ("crowded", "?")])
_SEGMENT_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("number", "<u4"),
        ("skipped", "u1"),
        ("n_windows", "u1"),
        ("lane", "u1"),
    ]
)
_DUPLICATE_WINDOWS_DTYPE = np.dtype([("number", "<u4"), ("windows", "<u4")])

_MAX_ANCHOR_COUNT = np.iinfo(np.uint8).max
_SORT_BYTES = 2**17
_PASSAGE_CHARS = 1_000
_MAX_DOC_ID = np.iinfo(np.int64).max


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 50,
    shard_bytes: int = 4 * 2**20,
    dictionary_samples: int = 1_000,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, the removed ``spans`` (maximal byte ranges with exclusive ends) and the ``kept``
    bytes. Texts are processed as UTF-8 bytes, so a span boundary may split a character. Matches are evaluated
    against the original input and never cross document boundaries.

    Nothing is removed from null, empty or short texts. Rows with the same id are not deduplicated against each
    other, and null ids sort last. Other columns are ignored.

    ``shard_bytes`` is the target shard size. A task needs about thirty times that much memory, and larger shards
    shuffle fewer, larger rows, so increase it with the corpus size as far as executor memory allows.
    ``dictionary_samples`` is the number of passages collected to train the dictionary that compresses shuffled
    segments. Neither parameter affects the result.
    """
    if length < anchors.MIN_WINDOW_BYTES:
        raise ValueError(f"length must be at least {anchors.MIN_WINDOW_BYTES}")
    spark = docs.sparkSession
    prepare_workers(spark)
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    texts = docs.select(col("doc_id").cast("bigint"), text_bytes.alias("text"))
    total_bytes = texts.agg(F.sum(F.length("text") + 32)).first()[0] or 0
    n_shards = max(parallelism(spark), total_bytes // shard_bytes)
    # An anchor with this many segments would add about a quarter of a shard's size to its bucket.
    skew_threshold = total_bytes // n_shards // (6 * length)
    load = partial(_Shard, length=length, buckets=n_shards)
    dictionary = compression.train_dictionary(
        sample_passages(docs, dictionary_samples, _PASSAGE_CHARS)
    )

    shard_id = pmod(xxhash64("doc_id", "text"), lit(n_shards)).cast("int")
    shards = texts.withColumn("shard", shard_id).groupBy("shard")
    shared_anchors = (
        shards.applyInArrow(
            lambda rows: _emit_anchor_counts(load(rows)), _MESSAGE_SCHEMA
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda msgs: _find_shared_anchors(msgs, skew_threshold), _MESSAGE_SCHEMA
        )
    )
    duplicates = (
        shards.cogroup(shared_anchors.groupBy("shard"))
        .applyInArrow(
            lambda rows, msgs: _emit_segments(load(rows), msgs, dictionary),
            f"{_MESSAGE_SCHEMA}, text binary",
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda msgs: _find_duplicates(msgs, length, dictionary), _MESSAGE_SCHEMA
        )
        .withColumnRenamed("records", "repeats")
    )
    responses = shared_anchors.unionByName(
        duplicates, allowMissingColumns=True
    ).groupBy("shard")
    return shards.cogroup(responses).applyInArrow(
        lambda rows, msgs: _remove_duplicate_spans(load(rows), msgs), _RESULT_SCHEMA
    )


class _Shard:
    """A shard's documents, sorted by id, and their segments. Deterministic, so each step can rebuild it."""

    def __init__(self, docs: pa.Table, length: int, buckets: int):
        self.docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.texts = Texts.of(self.docs["text"])
        self.number = docs["shard"][0].as_py()
        self.length = length
        self.buckets = buckets
        self.starts, self.n_windows, hashes = anchors.build_anchored_segments(
            self.texts, length
        )
        self.keys = _keys(hashes, buckets)
        doc_ids = self.docs["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()
        self.doc_ids = doc_ids[self.texts.owners(self.starts)]

    def candidates(self, shared_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find the segments whose anchor also occurs in another document.

        Returns their indices and, for each one, the index of the first segment with identical bytes.
        """
        keys, first_indices, key_indices = np.unique(
            self.keys, return_index=True, return_inverse=True
        )
        is_shared = np.zeros(len(keys), bool)
        is_shared[np.searchsorted(keys, shared_keys)] = True
        is_shared[
            key_indices[self.doc_ids != self.doc_ids[first_indices[key_indices]]]
        ] = True
        candidate_ids = np.flatnonzero(is_shared[key_indices])
        contents = self.contents(
            self.starts[candidate_ids], self.n_windows[candidate_ids]
        )
        content_ids = contents.dictionary_encode().indices.to_numpy()
        return (
            candidate_ids,
            candidate_ids[np.unique(content_ids, return_index=True)[1][content_ids]],
        )

    def contents(self, starts: np.ndarray, n_windows: np.ndarray) -> pa.Array:
        """Return the bytes covered by each run of consecutive windows."""
        ends = starts + n_windows + (self.length - 1)
        substrings = map(
            self.texts.raw.__getitem__, map(slice, starts.tolist(), ends.tolist())
        )
        return pa.array(substrings, pa.large_binary(), size=len(starts))


def _emit_anchor_counts(shard: _Shard) -> pa.Table:
    keys, counts = np.unique(shard.keys, return_counts=True)
    records = _pack_records(
        _ANCHOR_COUNT_DTYPE, anchor=keys, uses=np.minimum(counts, _MAX_ANCHOR_COUNT)
    )
    bucket_ids, bounds = _group_boundaries(keys >> 32)
    return _build_messages(shard.number, bucket_ids, records, bounds)


def _find_shared_anchors(messages: pa.Table, crowd: int) -> pa.Table:
    records, shard_ids = _unpack_messages(
        messages, "records", _ANCHOR_COUNT_DTYPE, "shard"
    )
    _, anchor_indices, shard_counts = np.unique(
        records["anchor"], return_inverse=True, return_counts=True
    )
    is_hot = np.bincount(anchor_indices, records["uses"])[anchor_indices] > crowd
    is_shared = shard_counts[anchor_indices] > 1
    responses = _pack_records(
        _SHARED_ANCHOR_DTYPE,
        anchor=records["anchor"][is_shared],
        crowded=is_hot[is_shared],
    )
    shard_ids, bounds = _group_boundaries(shard_ids[is_shared])
    return _build_messages(shard_ids, messages["bucket"][0].as_py(), responses, bounds)


def _emit_segments(shard: _Shard, responses: pa.Table, dictionary: bytes) -> pa.Table:
    shared_keys, is_hot_key = _unpack_shared_anchors(responses)
    distinct_ids = np.unique(shard.candidates(shared_keys)[1])
    is_hot_segment = np.isin(shard.keys[distinct_ids], shared_keys[is_hot_key])

    parent_indices, window_offsets = sizes_to_indices(
        np.where(is_hot_segment, shard.n_windows[distinct_ids], 1)
    )
    segment_ids = distinct_ids[parent_indices]
    is_split = is_hot_segment[parent_indices]
    starts = shard.starts[segment_ids] + window_offsets
    keys = shard.keys[segment_ids]
    n_windows = np.where(is_split, 1, shard.n_windows[segment_ids])
    hashes = anchors.hash_windows(shard.texts, starts[is_split], shard.length)
    keys[is_split] = _keys(hashes, shard.buckets)
    records = _pack_records(
        _SEGMENT_DTYPE,
        doc_id=shard.doc_ids[segment_ids],
        number=segment_ids,
        skipped=window_offsets,
        n_windows=n_windows,
        lane=keys,
    )

    order = np.argsort(keys >> 32, kind="stable")
    bucket_ids, bounds = _group_boundaries(keys[order] >> 32)
    contents = Texts.of(shard.contents(starts[order], n_windows[order]))
    messages = _build_messages(shard.number, bucket_ids, records[order], bounds)
    payloads = Texts(contents.raw, contents.bounds[bounds]).to_arrow().to_pylist()
    return messages.append_column(
        "text", pa.array(compression.compress(payloads, dictionary), pa.binary())
    )


def _find_duplicates(messages: pa.Table, length: int, dictionary: bytes) -> pa.Table:
    segments, shard_ids = _unpack_messages(messages, "records", _SEGMENT_DTYPE, "shard")
    sizes = segments["n_windows"].astype(np.int64) + (length - 1)
    raw = b"".join(compression.decompress(messages["text"].to_pylist(), dictionary))
    contents = Texts(raw, sizes_to_offsets(sizes)).to_arrow()

    # Sub-partition the bucket on additional anchor bits so that each sort fits in the CPU cache.
    sub_buckets = segments["lane"] % (sizes.sum() // _SORT_BYTES + 1)
    masks = np.zeros(len(segments), np.uint32)
    for sub_bucket in np.unique(sub_buckets):
        indices = np.flatnonzero(sub_buckets == sub_bucket)
        masks[indices] = _duplicate_window_masks(
            segments[indices], contents.take(indices), length
        )

    has_match = masks != 0
    responses = _pack_records(
        _DUPLICATE_WINDOWS_DTYPE,
        number=segments["number"][has_match],
        windows=masks[has_match],
    )
    shard_ids, bounds = _group_boundaries(shard_ids[has_match])
    return _build_messages(shard_ids, messages["bucket"][0].as_py(), responses, bounds)


def _duplicate_window_masks(
    segments: np.ndarray, contents: pa.Array, length: int
) -> np.ndarray:
    """Return a bitmask per segment marking the windows that also occur in an earlier document."""
    encoded = contents.dictionary_encode()
    distinct_contents = Texts.of(encoded.dictionary)
    content_ids = encoded.indices.to_numpy()
    n_windows = np.diff(distinct_contents.bounds) - (length - 1)
    parent_indices, window_offsets = sizes_to_indices(n_windows)
    ranks = rank_prefixes(
        distinct_contents.raw,
        distinct_contents.bounds[parent_indices] + window_offsets,
        length,
    )

    parent_indices, window_offsets = sizes_to_indices(segments["n_windows"])
    ranks = ranks[
        sizes_to_offsets(n_windows)[content_ids[parent_indices]] + window_offsets
    ]
    doc_ids = segments["doc_id"][parent_indices]
    min_doc_ids = np.full(len(ranks), _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, ranks, doc_ids)
    bits = (min_doc_ids[ranks] < doc_ids) << (
        window_offsets + segments["skipped"][parent_indices]
    )
    return np.add.reduceat(bits, sizes_to_offsets(segments["n_windows"])[:-1])


def _remove_duplicate_spans(shard: _Shard, responses: pa.Table) -> pa.Table:
    candidate_ids, original_ids = shard.candidates(_unpack_shared_anchors(responses)[0])
    duplicates, _ = _unpack_messages(
        responses, "repeats", _DUPLICATE_WINDOWS_DTYPE, "bucket"
    )
    masks = np.zeros(len(shard.starts), np.int64)
    np.bitwise_or.at(masks, duplicates["number"], duplicates["windows"])
    is_local_duplicate = shard.doc_ids[candidate_ids] > shard.doc_ids[original_ids]
    masks = np.where(is_local_duplicate, -1, masks[original_ids])

    parent_indices, offsets = sizes_to_indices(shard.n_windows[candidate_ids])
    starts = (shard.starts[candidate_ids][parent_indices] + offsets)[
        (masks[parent_indices] >> offsets) & 1 == 1
    ]
    return _remove_windows(shard, starts)


def _remove_windows(shard: _Shard, window_starts: np.ndarray) -> pa.Table:
    """Remove the windows at ``window_starts``, which must be sorted, and return the shard's result rows."""
    texts = shard.texts
    text_indices = shard.texts.owners(window_starts)
    is_span_start = run_start_mask(text_indices) | (
        np.diff(window_starts, prepend=0) > shard.length
    )
    starts = window_starts[is_span_start]
    ends = window_starts[np.roll(is_span_start, -1)] + shard.length
    text_indices = text_indices[is_span_start]
    bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    spans = to_struct_array(
        start=starts - texts.bounds[text_indices], end=ends - texts.bounds[text_indices]
    )

    kept_slices = map(slice, [0, *ends.tolist()], [*starts.tolist(), None])
    kept_bytes = b"".join(texts.raw[kept_slice] for kept_slice in kept_slices)
    return pa.table(
        {
            "doc_id": shard.docs["doc_id"],
            "n_bytes": np.diff(texts.bounds),
            "spans": to_list_array(spans, bounds),
            "kept": _to_binary_array(
                kept_bytes, texts.bounds - sizes_to_offsets(ends - starts)[bounds]
            ),
        }
    )


def _keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Build partition keys by replacing the upper 32 bits of each hash with its bucket id."""
    return ((((hashes >> 32) % buckets) << 32) | (hashes & 0xFFFFFFFF)).astype(np.int64)


def _unpack_shared_anchors(responses: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    records, bucket_ids = _unpack_messages(
        responses, "records", _SHARED_ANCHOR_DTYPE, "bucket"
    )
    return (bucket_ids.astype(np.int64) << 32) | records["anchor"], records["crowded"]


def _pack_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Pack the fields into a structured array. Values wider than their field are truncated to the low bits."""
    return np.asarray(np.rec.fromarrays([fields[name] for name in dtype.names], dtype))


def _group_boundaries(receiver_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    group_starts = np.flatnonzero(run_start_mask(receiver_ids))
    return receiver_ids[group_starts], np.append(group_starts, len(receiver_ids))


def _to_binary_array(raw: bytes, bounds: np.ndarray) -> pa.Array:
    return Texts(raw, bounds).to_arrow().cast(pa.binary())


def _build_messages(
    shard_id: np.ndarray | int,
    bucket_id: np.ndarray | int,
    records: np.ndarray,
    bounds: np.ndarray,
) -> pa.Table:
    """Build one message row for each slice of ``records`` between consecutive ``bounds``."""
    return pa.table(
        {
            "shard": np.full(len(bounds) - 1, shard_id, np.int32),
            "bucket": np.full(len(bounds) - 1, bucket_id, np.int32),
            "records": _to_binary_array(records.tobytes(), bounds * records.itemsize),
        }
    )


def _unpack_messages(
    messages: pa.Table, records_col: str, dtype: np.dtype, sender_col: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return all records packed in ``records_col`` and the sender id of each."""
    messages = messages.select([records_col, sender_col]).drop_null()
    packed = Texts.of(messages[records_col])
    sender_ids = np.repeat(
        messages[sender_col].to_numpy(), np.diff(packed.bounds) // dtype.itemsize
    )
    return np.frombuffer(packed.raw, dtype), sender_ids
