from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tagtide.llm import plans, token_counts
from tagtide.llm.token_counts import count_tokens
from tagtide.llm.vocabulary import read_tokenizer
from tests.llm.corpus import (
    assert_df_rows_equal,
    make_edge_case_rows,
    make_documents_df,
    generate_text,
)


def compute_expected_counts(rows, path):
    if path.endswith(".model"):
        encode = SentencePieceProcessor(model_file=path).encode
    else:
        encode = Tokenizer.from_file(path).encode
    return [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_counts_match_reference_tokenizer_on_edge_cases(
    spark, tokenizer_dir, name
):
    rng, path = Random(1), f"{tokenizer_dir}/{name}"
    fragments = [
        " ",
        "   ",
        "\n",
        "'",
        "'ll",
        "s",
        "word",
        "12",
        "?!",
        "語",
        "😀",
        "<|endoftext|>",
        " the",
    ]
    rows = make_edge_case_rows() + [
        (100 + n, "".join(rng.choices(fragments, k=600))) for n in range(40)
    ]
    counts_df = count_tokens(
        make_documents_df(spark, rows),
        read_tokenizer(spark, path),
        chunk_chars=200,
        overlap_chars=48,
    )
    assert_df_rows_equal(counts_df, compute_expected_counts(rows, path))


def test_retries_only_unaligned_documents_with_larger_overlap(
    spark, tokenizer_dir, tokenizer_file, monkeypatch
):
    attempts = []
    original_encode_chunks = token_counts._encode_chunks

    def spy_encode_chunks(texts_df, encoder, stride, overlap):
        attempts.append((overlap, texts_df.count()))
        return original_encode_chunks(texts_df, encoder, stride, overlap)

    monkeypatch.setattr(token_counts, "_encode_chunks", spy_encode_chunks)
    rows = [
        (1, generate_text(1, 2000)),
        (2, generate_text(2, 200)[:950] + "x" * 300 + generate_text(3, 2000)),
    ]
    counts_df = count_tokens(
        make_documents_df(spark, rows),
        tokenizer_file,
        chunk_chars=1000,
        overlap_chars=64,
    )
    assert_df_rows_equal(
        counts_df, compute_expected_counts(rows, f"{tokenizer_dir}/byte_bpe_50k.json")
    )
    assert attempts == [(64, 2), (512, 1)]


def test_empty_input_returns_no_rows(spark, tokenizer_file):
    assert count_tokens(make_documents_df(spark, []), tokenizer_file).collect() == []


def test_sample_document_counts_match_reference_tokenizer(
    spark, sample_dir, sample_texts, tokenizer_dir
):
    expected_counts = compute_expected_counts(
        sample_texts, f"{tokenizer_dir}/byte_bpe_50k.json"
    )
    assert_df_rows_equal(
        plans.count_document_tokens(spark, sample_dir),
        [(*row, row[2] > 1024) for row in expected_counts],
    )
