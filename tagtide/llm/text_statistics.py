"""Text statistics used by the quality rules, computed over the full text of each document."""

import string
from collections.abc import Collection
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tagtide.llm.arrays import (
    WHITESPACE,
    Ranges,
    Texts,
    run_start_mask,
    to_list_array,
    to_struct_array,
    segmented_sum,
)
from tagtide.llm.tasks import apply_text_kernel

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_capitals",
    "n_digits",
    "n_marks",
    "n_flagged_words",
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 3


def with_statistics(
    docs: DataFrame, flagged_words: Collection[str] = (), output_col: str = "statistics"
) -> DataFrame:
    """Add a struct column of :data:`COUNTS`. Words are split on ASCII whitespace; null texts have all-zero counts.

    - ``word_chars``: code points in words.
    - ``n_symbols``, ``n_capitals``, ``n_digits``, ``n_marks``: :data:`SYMBOLS`, A-Z, 0-9 and ASCII punctuation.
    - ``n_lines``: non-blank lines; ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that repeats within the text, including its first occurrence.
    - ``n_flagged_words``: words whose normalized form (see :func:`with_normalized_words`) is in ``flagged_words``.
    """
    flagged = pa.array(sorted(flagged_words), pa.large_string())
    schema = ", ".join(f"{name} bigint" for name in COUNTS)
    return apply_text_kernel(
        docs, output_col, partial(_compute_statistics, flagged), schema
    )


def with_normalized_words(docs: DataFrame, output_col: str = "words") -> DataFrame:
    """Add each text's distinct words, with A-Z lowercased and leading and trailing ASCII punctuation stripped.

    Punctuation-only words are dropped, and a null text produces an empty array.
    """
    return apply_text_kernel(
        docs, output_col, _distinct_normalized_words, "array<string>"
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.ascii_trim(
        pc.ascii_lower(words.cast(pa.large_string())), string.punctuation
    )


def _distinct_normalized_words(texts: Texts) -> pa.Array:
    words = texts.runs(~texts.is_among(WHITESPACE))
    normalized = _normalize_words(texts.cut(words))
    is_word = pc.binary_length(normalized).to_numpy() > 0
    vocabulary = normalized.cast(pa.string()).dictionary_encode()
    text_indices, word_ids = _distinct_pairs(
        vocabulary.indices.to_numpy()[is_word], words.owners[is_word]
    )
    return to_list_array(
        vocabulary.dictionary.take(word_ids),
        np.searchsorted(text_indices, np.arange(len(texts) + 1)),
    )


def _compute_statistics(flagged: pa.Array, texts: Texts) -> pa.Array:
    word_mask = ~texts.is_among(WHITESPACE)
    words = texts.runs(word_mask)
    text_indices = words.owners
    vocabulary = texts.cut(words).dictionary_encode()
    word_ids = vocabulary.indices.to_numpy()
    is_flagged = pc.is_in(_normalize_words(vocabulary.dictionary), flagged).to_numpy(
        zero_copy_only=False
    )
    n_lines, n_distinct_lines = _count_lines(texts, words)

    def count_chars(charset: bytes) -> np.ndarray:
        return texts.count(texts.is_among(charset))

    return to_struct_array(
        n_words=words.counts,
        word_chars=segmented_sum(words.ends - words.starts, words.bounds)
        - texts.count(~texts.begins_character()),
        n_symbols=count_chars(SYMBOLS),
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=segmented_sum(
            _repeated_ngram_mask(word_ids, text_indices), words.bounds
        ),
        n_lines=n_lines,
        n_distinct_words=_count_distinct(word_ids, text_indices, len(texts)),
        n_capitals=count_chars(string.ascii_uppercase.encode()),
        n_digits=count_chars(string.digits.encode()),
        n_marks=count_chars(string.punctuation.encode()),
        n_flagged_words=segmented_sum(is_flagged[word_ids], words.bounds),
    )


def _count_lines(texts: Texts, words: Ranges) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = texts.runs(texts.data != ord("\n"))
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    line_ids = texts.cut(lines).dictionary_encode().indices.to_numpy()
    n_distinct = _count_distinct(line_ids[has_word], lines.owners[has_word], len(texts))
    return segmented_sum(has_word, lines.bounds), n_distinct


def _count_distinct(
    ids: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    return np.bincount(_distinct_pairs(ids, text_indices)[0], minlength=n_texts)


def _distinct_pairs(
    ids: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, id) pairs as two arrays."""
    keys = np.sort((text_indices << 32) | ids)
    keys = keys[run_start_mask(keys)]
    return keys >> 32, keys & 0xFFFFFFFF


def _repeated_ngram_mask(word_ids: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within its text.

    Each pass extends the n-grams by one word, assigns them collision-free ids and keeps only those that repeat.
    """
    last_offset = REPEAT_WORDS - 1
    starts = np.flatnonzero(
        text_indices[last_offset:]
        == text_indices[: max(len(text_indices) - last_offset, 0)]
    )
    ngram_ids = text_indices[starts]
    for offset in range(REPEAT_WORDS):
        ngram_ids = (
            pa.array((ngram_ids << 32) | word_ids[starts + offset])
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated].astype(np.int64)
    mask = np.zeros(len(word_ids), bool)
    mask[starts[:, None] + np.arange(REPEAT_WORDS)] = True
    return mask
