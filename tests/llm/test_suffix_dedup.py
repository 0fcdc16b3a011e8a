import math
import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagtide.llm import plans, suffix_dedup
from tagtide.llm.anchors import build_anchored_segments
from tagtide.llm.bucket_pointers import rank_prefixes
from tagtide.llm.suffix_dedup import remove_duplicate_substrings
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    assert_df_rows_equal,
    make_edge_case_rows,
    digest,
    make_documents_df,
    generate_text,
    make_texts,
)


def compute_expected_dedup_rows(rows, length=50):
    encoded = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, text in sorted(encoded, key=lambda row: row[1]):
        for start in range(len(text) - length + 1):
            min_rank_by_window.setdefault(text[start : start + length], rank)
    for doc_id, rank, text in encoded:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if min_rank_by_window[text[start : start + length]] < rank:
                duplicate_mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, len(text), spans, bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0" * 9, b"a", b"ab" * 7, b"abc" * 9, b"\xff"]), max_size=40
    ),
    st.integers(8, 50),
)
def test_rank_prefixes_assigns_lexicographic_dense_ranks(fragments, length):
    raw = b"".join(fragments) + bytes(length)
    prefixes = [
        raw[start : start + length] for start in range(0, len(raw) - length + 1, 2)
    ]
    rank_by_prefix = {prefix: rank for rank, prefix in enumerate(sorted(set(prefixes)))}
    assert rank_prefixes(raw, 2 * np.arange(len(prefixes)), length).tolist() == [
        rank_by_prefix[prefix] for prefix in prefixes
    ]


@pytest.mark.parametrize("length", [16, 50, 120])
def test_each_window_is_in_one_segment_and_equal_windows_share_an_anchor(length):
    texts = make_texts([text or "" for _, text in make_edge_case_rows()])
    anchor_by_window, covered_offsets = {}, []
    for segment_start, window_count, anchor in zip(
        *build_anchored_segments(texts, length), strict=True
    ):
        for start in range(segment_start, segment_start + window_count):
            assert (
                anchor_by_window.setdefault(texts.raw[start : start + length], anchor)
                == anchor
            )
            covered_offsets.append(start)
    bounds = zip(texts.bounds[:-1], texts.bounds[1:], strict=True)
    assert covered_offsets == [
        start
        for doc_start, doc_end in bounds
        for start in range(doc_start, doc_end - length + 1)
    ]


def test_removes_only_duplicates_of_at_least_50_bytes(spark):
    passage = "The quick brown fox jumps over the lazy dog again."
    rows = [
        (3, f"<{passage}>"),
        (1, f"[{passage}]"),
        (5, f"({passage[:49]})"),
        (0, passage[:25]),
        (2, passage[25:]),
    ]
    deduplicated = {
        row.doc_id: bytes(row.kept).decode()
        for row in remove_duplicate_substrings(make_documents_df(spark, rows)).collect()
    }
    assert deduplicated == dict(rows) | {3: "<>"}


@pytest.mark.parametrize("length", [16, 50, 90])
def test_edge_cases_match_brute_force(spark, length):
    rows = [*make_edge_case_rows(), (70, "z" * 60), (-9, "ab " * 40)]
    assert_df_rows_equal(
        remove_duplicate_substrings(
            make_documents_df(spark, rows), length, shard_bytes=20_000
        ),
        compute_expected_dedup_rows(rows, length),
    )


@pytest.mark.parametrize("shard_bytes", [2_000, 2**22])
def test_deduplicates_overlapping_fragments_and_frequent_passage(spark, shard_bytes):
    rng = Random(0)
    source = generate_text("source", 400)
    common_passage = generate_text("common", 12)
    offsets = [rng.randrange(len(source)) for _ in range(1800)]
    fragments = [source[offset : offset + rng.randint(20, 90)] for offset in offsets]
    rows = [
        (n, fragments[2 * n] + common_passage * (n % 3 > 0) + fragments[2 * n + 1])
        for n in range(900)
    ]
    assert_df_rows_equal(
        remove_duplicate_substrings(
            make_documents_df(spark, rows), shard_bytes=shard_bytes
        ),
        compute_expected_dedup_rows(rows),
    )


def test_hot_anchor_is_distributed_evenly_across_buckets():
    texts = [
        f"{generate_text(n, 9)} {'=' * 36} {generate_text(-n, 9)}"
        for n in range(1, 2000)
    ]
    docs = pa.table(
        {"doc_id": range(len(texts)), "text": texts, "shard": [0] * len(texts)}
    )
    shard = suffix_dedup._Shard(docs, length=50, buckets=64)
    anchor_counts = suffix_dedup._emit_anchor_counts(shard)
    duplicated_counts = [
        pa.concat_tables([anchor_counts.slice(i, 1)] * 2)
        for i in range(len(anchor_counts))
    ]
    shared_anchors = pa.concat_tables(
        suffix_dedup._find_shared_anchors(counts, crowd=255)
        for counts in duplicated_counts
    )
    sizes = [
        len(text)
        for text in suffix_dedup._emit_segments(shard, shared_anchors, b"")[
            "text"
        ].to_pylist()
    ]
    assert max(sizes) < 1.5 * np.mean(sizes)


def test_handles_empty_input_and_rejects_length_below_minimum(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least"):
        remove_duplicate_substrings(make_documents_df(spark, []), length=8)


def test_deduplicates_sample_documents_with_single_file_scan(
    spark, sample_dir, sample_texts
):
    result_df = plans.repeated_passages(spark, sample_dir)
    assert_df_rows_equal(
        result_df,
        [
            (doc_id, size, size - len(deduplicated), len(spans), digest(deduplicated))
            for doc_id, size, spans, deduplicated in compute_expected_dedup_rows(
                sample_texts
            )
        ],
    )
    assert (
        get_physical_plan(result_df)
        .partition("== Initial Plan ==")[0]
        .count("FileScan")
        == 1
    )
    assert result_df.count() == len(sample_texts)
