"""A positional inverted index of a corpus, stored as a Parquet table, with phrase search.

The index is partitioned by document: a *segment* covers a few megabytes of text and has one posting list row per
term, plus one metadata row with a null term per document. As a result, building it requires no shuffle, posting lists
of very frequent terms are bounded by the segment size, and search parallelism scales with the corpus.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    isnull,
    lit,
    regexp_extract_all,
    struct,
    zeroifnull,
)

from tagtide.llm.arrays import (
    Texts,
    run_start_mask,
    sizes_to_indices,
    to_list_array,
    sizes_to_offsets,
    slice_by_size,
    to_struct_array,
    to_contiguous_array,
)
from tagtide.llm.tasks import lower_ascii, prepare_workers, slices, text_or_empty
from tagtide.operators.skew import skew_join
from tagtide.workspace import materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_WORD_BYTES = b"".join(re.findall(WORD_PATTERN.encode(), bytes(range(256))))
_INDEX_SCHEMA = (
    "segment bigint, term string, frequency bigint, positions binary, "
    "doc_id bigint, first_word bigint, n_words bigint"
)
_MATCHES_SCHEMA = (
    "doc_id bigint, n_words bigint, n_hit bigint, "
    "matches array<struct<item_id string, start bigint, end bigint>>"
)
_POSITION_DTYPE = np.dtype("<u4")
_POSITION_BITS = 32
_MAX_BATCH_CANDIDATES = 2**20


def extract_index_terms(column: str) -> Column:
    """Tokenize text into index terms: lowercase A-Z and split on non-alphanumeric ASCII characters."""
    return regexp_extract_all(lower_ascii(text_or_empty(column)), lit(WORD_PATTERN), 0)


def build_index(
    docs_df: DataFrame, path: str, segment_bytes: int = 8 * 2**20
) -> DataFrame:
    """Write the postings for all documents to ``path``, which must not exist, and return the index.

    Each row is indexed as a separate document regardless of its ID. Null and empty texts are documents with no words.
    """
    prepare_workers(docs_df.sparkSession)
    texts_df = docs_df.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    index_df = texts_df.mapInArrow(
        partial(_index_partition, segment_bytes), _INDEX_SCHEMA
    )
    index_df.write.option("parquet.block.size", 2 * segment_bytes).parquet(
        path, compression="zstd"
    )
    return read_index(docs_df.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index stored at ``path``."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(path)


def search_phrases(
    index_df: DataFrame, phrases_df: DataFrame, slop: int = 0
) -> DataFrame:
    """Search for phrases (``item_id``, array of ``terms``), and return one row per indexed document.

    A phrase matches where its terms appear in order with at most ``slop`` intervening words in total. ``matches``
    holds end-exclusive word ranges, merged per item, and ``n_hit`` counts the words covered by any match.

    Each phrase is routed only to segments that contain its rarest term, and only posting lists for query terms are
    shuffled. Nothing is collected to the driver, and Spark broadcasts the phrases only if their stored size is small.
    """
    prepare_workers(index_df.sparkSession)
    phrases_df = phrases_df.select(col("item_id").cast("string"), "terms").distinct()
    phrase_terms_df = materialize(
        phrases_df.withColumn("term", explode(array_distinct("terms")))
    )
    postings_df = index_df.join(
        materialize(phrase_terms_df.select("term").distinct()), "term", "left_semi"
    )

    frequencies_df = postings_df.groupBy("term").agg(
        F.sum("frequency").alias("frequency")
    )
    rarest_term = F.min(struct(zeroifnull("frequency"), "term"))["term"].alias("term")
    rarest_terms_df = (
        skew_join(phrase_terms_df, frequencies_df, ["term"], "left")
        .groupBy("item_id", "terms")
        .agg(rarest_term)
    )
    segment_terms_df = index_df.select(col("segment").alias("holder"), "term")
    routed_phrases_df = segment_terms_df.join(
        materialize(rarest_terms_df), "term"
    ).drop("term")

    segments = postings_df.unionByName(index_df.filter(isnull("term"))).groupBy(
        "segment"
    )
    return segments.cogroup(routed_phrases_df.groupBy("holder")).applyInArrow(
        lambda rows, phrases: _search_segment(rows, phrases, slop), _MATCHES_SCHEMA
    )


def _index_partition(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_segment_id = TaskContext.get().partitionId() << 32
    for segment_id, docs in enumerate(
        _iter_segments(batches, segment_bytes), first_segment_id
    ):
        yield from _index_segment(segment_id, docs).to_batches()


def _iter_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the documents of each segment. All segments but the last are full, regardless of input batch size."""
    pending = []
    for batch in batches:
        docs = pa.concat_batches([*pending, batch])
        segments = [
            docs[row_slice] for row_slice in slices(docs["text"], segment_bytes)
        ]
        yield from segments[:-1]
        pending = segments[-1:]
    yield from pending


def _encode_terms(column: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded terms and the word count of each text, tokenizing one slice at a time."""
    terms, counts = [], []
    for row_slice in slices(column):
        texts = Texts.of(column[row_slice]).lowered()
        words = texts.runs(texts.is_among(_WORD_BYTES))
        terms.append(texts.cut(words))
        counts.append(words.counts)
    return to_contiguous_array(
        pa.chunked_array(terms)
    ).dictionary_encode(), np.concatenate(counts)


def _index_segment(segment_id: int, docs: pa.RecordBatch) -> pa.Table:
    terms, n_words = _encode_terms(docs["text"])
    term_ids = terms.indices.to_numpy().astype(np.int64)
    positions = np.sort((term_ids << _POSITION_BITS) | np.arange(len(term_ids))).astype(
        _POSITION_DTYPE
    )
    frequencies = np.bincount(term_ids)
    posting_lists = Texts(
        positions.tobytes(), sizes_to_offsets(frequencies) * _POSITION_DTYPE.itemsize
    )
    postings = {
        "term": terms.dictionary.cast(pa.string()),
        "frequency": frequencies,
        "positions": posting_lists.to_arrow().cast(pa.binary()),
    }
    doc_metadata = {
        "doc_id": docs["doc_id"],
        "first_word": sizes_to_offsets(n_words)[:-1],
        "n_words": n_words,
    }
    rows = pa.concat_tables(
        [pa.table(postings), pa.table(doc_metadata)], promote_options="default"
    )
    return rows.add_column(0, "segment", pa.repeat(segment_id, len(rows)))


class _Postings:
    """A segment's posting lists, stored as one sorted array of packed (term ID, position) keys."""

    def __init__(self, rows: pa.Table):
        self.terms = to_contiguous_array(rows["term"])
        self.frequencies = rows["frequency"].to_numpy()
        self._offsets = sizes_to_offsets(self.frequencies)
        self._positions = np.frombuffer(
            Texts.of(rows["positions"]).raw, _POSITION_DTYPE
        )
        term_ids = np.repeat(np.arange(len(rows)), self.frequencies)
        self._keys = np.append(
            (term_ids << _POSITION_BITS) + self._positions, np.iinfo(np.int64).max
        )

    def occurrences(self, phrases: np.ndarray, slop: int) -> tuple[np.ndarray, ...]:
        """Return each match's phrase index, start and earliest end. ``phrases`` has one row of term IDs per phrase."""
        rarity_order = np.argsort(self.frequencies[phrases], axis=1)
        rarest_term_ids = phrases[np.arange(len(phrases)), rarity_order[:, 0]]
        phrase_idx, candidate_idx = sizes_to_indices(
            self.frequencies[rarest_term_ids] * (slop + 1)
        )
        posting_idx, shifts = np.divmod(candidate_idx, slop + 1)
        starts = (
            self._positions[self._offsets[rarest_term_ids[phrase_idx]] + posting_idx]
            - rarity_order[phrase_idx, 0]
            - shifts
        )

        for offsets in rarity_order.T[1:]:
            min_positions = starts + offsets[phrase_idx]
            within_slop = (
                self._next(phrases[phrase_idx, offsets[phrase_idx]], min_positions)
                <= min_positions + slop
            )
            phrase_idx = phrase_idx[within_slop]
            starts = starts[within_slop]

        is_valid_start = self._next(phrases[phrase_idx, 0], starts) == starts
        phrase_idx, starts, ends = (
            phrase_idx[is_valid_start],
            starts[is_valid_start],
            starts[is_valid_start] + 1,
        )
        for offset in range(1, phrases.shape[1]):
            next_positions = self._next(phrases[phrase_idx, offset], ends)
            within_slop = next_positions <= starts + offset + slop
            phrase_idx = phrase_idx[within_slop]
            starts = starts[within_slop]
            ends = next_positions[within_slop] + 1
        return phrase_idx, starts, ends

    def _next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a value past all positions if none exists."""
        base_keys = term_ids << _POSITION_BITS
        return (
            self._keys[np.searchsorted(self._keys, base_keys + positions)] - base_keys
        )


def _search_segment(rows: pa.Table, phrases: pa.Table, slop: int) -> pa.Table:
    docs = rows.filter(rows["term"].is_null()).sort_by(
        [("first_word", "ascending"), ("n_words", "ascending")]
    )
    postings = _Postings(rows.filter(rows["term"].is_valid()))
    items = to_contiguous_array(phrases["item_id"]).dictionary_encode(
        null_encoding="encode"
    )
    doc_offsets = sizes_to_offsets(docs["n_words"].to_numpy())

    # Shift ranges by one position per document so that ranges in adjacent documents are never merged.
    match_batches = [np.zeros((3, 0), np.int64)]
    for phrase_idx, starts, ends in _find_occurrences(
        postings, to_contiguous_array(phrases["terms"]), slop
    ):
        doc_idx = np.searchsorted(doc_offsets, starts, "right") - 1
        shifted_ranges = np.stack(
            [items.indices.to_numpy()[phrase_idx], starts + doc_idx, ends + doc_idx]
        )
        match_batches.append(
            _merge_ranges(*shifted_ranges[:, ends <= doc_offsets[doc_idx + 1]])
        )
    doc_offsets = doc_offsets + np.arange(len(doc_offsets))

    matches = _merge_ranges(*np.hstack(match_batches))
    item_idx, starts, ends = matches[:, np.lexsort(matches[[2, 1]])]
    _, hit_starts, hit_ends = _merge_ranges(np.zeros_like(item_idx), starts, ends)
    doc_starts = doc_offsets[np.searchsorted(doc_offsets, starts, "right") - 1]
    ranges = to_struct_array(
        item_id=items.dictionary.take(item_idx),
        start=starts - doc_starts,
        end=ends - doc_starts,
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_words": docs["n_words"],
            "n_hit": np.diff(
                sizes_to_offsets(hit_ends - hit_starts)[
                    np.searchsorted(hit_starts, doc_offsets)
                ]
            ),
            "matches": to_list_array(ranges, np.searchsorted(starts, doc_offsets)),
        }
    )


def _find_occurrences(
    postings: _Postings, phrases: pa.ListArray, slop: int
) -> Iterator[tuple]:
    """Search for phrases whose terms all occur in the segment, grouped by length, in bounded batches of candidates."""
    term_ids = (
        pc.index_in(phrases.flatten(), postings.terms)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    widths = phrases.value_lengths().to_numpy()
    for width in np.unique(widths):
        phrase_ids = np.flatnonzero(widths == width)
        term_matrix = term_ids[
            sizes_to_offsets(widths)[phrase_ids, None] + np.arange(width)
        ]
        has_all_terms = (term_matrix >= 0).all(axis=1)
        phrase_ids = phrase_ids[has_all_terms]
        term_matrix = term_matrix[has_all_terms]
        for row_slice in slice_by_size(
            postings.frequencies[term_matrix].min(axis=1) * (slop + 1),
            _MAX_BATCH_CANDIDATES,
        ):
            phrase_idx, starts, ends = postings.occurrences(
                term_matrix[row_slice], slop
            )
            yield phrase_ids[row_slice][phrase_idx], starts, ends


def _merge_ranges(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Merge overlapping or adjacent ranges within each group. Return three rows: groups, starts and ends."""
    order = np.lexsort((starts, groups))
    groups, starts, base_keys = (
        groups[order],
        starts[order],
        groups[order] << _POSITION_BITS,
    )
    running_max_end = np.maximum.accumulate(base_keys + ends[order]) - base_keys
    is_range_start = run_start_mask(groups) | (starts > np.roll(running_max_end, 1))
    return np.stack(
        [
            groups[is_range_start],
            starts[is_range_start],
            running_max_end[np.roll(is_range_start, -1)],
        ]
    )
