import json
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tagtide.llm import plans
from tagtide.llm.bpe import BpeCodec, with_decoded_text, with_token_ids
from tagtide.llm.vocabulary import Vocabulary, read_tokenizer, bytes_to_unicode
from tests.helpers import make_df, get_physical_plan
from tests.llm.corpus import (
    assert_df_rows_equal,
    make_edge_case_rows,
    digest,
    make_documents_df,
    make_texts,
)

TEXT_FRAGMENTS = [
    *" \n\t\xa0\x1c'stdml1!é語😀",
    "  ",
    "re",
    "ve",
    "ll",
    "<|endoftext|>",
    "<|endof",
    "text|>",
    " the",
    "࢏",
]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join)


@pytest.fixture(scope="module")
def codec(vocabulary):
    return BpeCodec(vocabulary)


def get_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=400)
@given(texts=st.lists(EDGE_CASE_TEXTS | st.text(), max_size=8))
def test_encode_matches_reference_tokenizer_and_round_trips(
    codec, library_tokenizer, texts
):
    ids = codec.encode(make_texts(texts))
    assert ids.to_pylist() == [get_token_ids(library_tokenizer, text) for text in texts]
    assert codec.decode(ids).to_pylist() == texts


@settings(deadline=None, database=None)
@given(ids=st.lists(st.integers(90, 260) | st.integers(0, 50_300)))
def test_decode_matches_reference_tokenizer(codec, library_tokenizer, ids):
    decoded = codec.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        library_tokenizer.decode(ids, skip_special_tokens=False)
    ]


@pytest.mark.parametrize("seed", range(20))
def test_merge_rank_takes_precedence_over_longest_match(tokenizer_file, seed):
    rng, tokens, merges = Random(seed), ["a", "b"], []
    while len(merges) < 25:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 8:
            tokens.append(left + right)
            merges.append([left, right])
    vocab_tokens = [
        *(bytes_to_unicode(bytes([byte])) for byte in range(256)),
        *tokens[2:],
    ]
    config = json.loads(tokenizer_file) | {"added_tokens": []}
    config["model"] |= {
        "vocab": {token: token_id for token_id, token in enumerate(vocab_tokens)},
        "merges": merges,
    }
    config = json.dumps(config).encode()

    texts = ["".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(300)]
    reference_tokenizer = Tokenizer.from_buffer(config)
    ids = BpeCodec(Vocabulary.parse(config)).encode(make_texts(texts))
    assert ids.to_pylist() == [
        get_token_ids(reference_tokenizer, text) for text in texts
    ]


def test_tokenizes_edge_case_rows(spark, vocabulary, library_tokenizer):
    rows = make_edge_case_rows()
    result_df = with_token_ids(
        make_documents_df(spark, rows), vocabulary, round_trip=True
    )
    expected = [
        (doc_id, "my shard", get_token_ids(library_tokenizer, text), text or "")
        for doc_id, text in rows
    ]
    assert_df_rows_equal(result_df.select("doc_id", "shard", "tokens.*"), expected)
    assert with_token_ids(make_documents_df(spark, []), vocabulary).collect() == []


def test_decoding_skips_null_and_invalid_token_ids(spark, vocabulary):
    ids_df = make_df(
        spark,
        [([15496, None, -1, 10**6, 995],), (None,), ([],), ([127, 50256],)],
        "ids array<int>",
    )
    decoded_df = with_decoded_text(ids_df, vocabulary).select("text")
    assert_df_rows_equal(
        decoded_df, [("Hello world",), ("",), ("",), ("�<|endoftext|>",)]
    )


def test_rejects_non_byte_level_tokenizer(spark, tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.parse(
            read_tokenizer(spark, f"file://{tokenizer_dir}/word_bpe_49k.json")
        )


def test_sample_documents_round_trip_in_one_pass_without_shuffle(
    spark, sample_dir, sample_texts, library_tokenizer
):
    encoded = [
        (doc_id, text, get_token_ids(library_tokenizer, text))
        for doc_id, text in sample_texts
    ]
    result_df = plans.audit_token_round_trip(spark, sample_dir)
    assert_df_rows_equal(
        result_df,
        [
            (i, len(ids), digest(",".join(map(str, ids))), digest(text))
            for i, text, ids in encoded
        ],
    )
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1
    assert "Exchange" not in get_physical_plan(result_df)
