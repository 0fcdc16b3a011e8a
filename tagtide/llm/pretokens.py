r"""Pre-tokenization for byte-level BPE: split texts into words that are encoded independently.

Equivalent to applying ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``
between special tokens. Boundaries are computed from adjacent character classes, vectorized over the whole batch.
"""

import re
import sys
from collections.abc import Collection, Iterator

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from tagtide.llm.arrays import Ranges, Texts, run_start_mask

LOOKAHEAD = 3

_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_UNKNOWN, _LETTER, _NUMBER, _SPACE, _OTHER = range(5)
_CLASS_SAMPLE_CHARS = {_LETTER: "a", _NUMBER: "1", _SPACE: "\t", _OTHER: "!"}

_char_class_cache = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)


def split_words(texts: Texts, special_tokens: Collection[bytes] = ()) -> Ranges:
    """Split each text into word ranges that cover it without gaps. A special token is always a single word."""
    byte_offsets = np.append(np.flatnonzero(texts.begins_character()), len(texts.raw))
    code_points = np.frombuffer(
        texts.raw.decode().encode("utf-32-le") + bytes(4 * LOOKAHEAD), "<u4"
    )
    special_spans = np.searchsorted(
        byte_offsets, list(_find_special_tokens(texts, special_tokens))
    ).reshape(-1, 2)
    is_boundary = np.zeros(len(code_points), bool)
    is_boundary[np.searchsorted(byte_offsets, texts.bounds)] = is_boundary[
        special_spans
    ] = True

    classes = _classify_code_points(code_points)
    is_word_start = run_start_mask(classes) | is_boundary
    _split_trailing_whitespace(
        is_word_start, is_boundary, code_points, classes == _SPACE
    )
    _join_contractions(is_word_start, is_boundary, code_points)
    for start, end in special_spans.tolist():
        is_word_start[start + 1 : end] = False

    word_offsets = byte_offsets[np.flatnonzero(is_word_start[: len(byte_offsets)])]
    return Ranges(
        word_offsets[:-1], word_offsets[1:], np.searchsorted(word_offsets, texts.bounds)
    )


def _find_special_tokens(
    texts: Texts, special_tokens: Collection[bytes]
) -> Iterator[tuple[int, int]]:
    present_tokens = sorted(
        (token for token in special_tokens if token in texts.raw), key=len
    )
    if present_tokens:
        pattern = re.compile(b"|".join(map(re.escape, reversed(present_tokens))))
        for start, end in zip(texts.bounds[:-1], texts.bounds[1:], strict=True):
            yield from (
                match.span() for match in pattern.finditer(texts.raw, start, end)
            )


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify code points by probing the tokenizers library, since Unicode versions differ. Results are cached."""
    classes = _char_class_cache[code_points]
    uncached = np.unique(code_points[classes == _UNKNOWN]).tolist()
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for code_point in uncached:
        matches = (
            kind
            for kind, sample in _CLASS_SAMPLE_CHARS.items()
            if len(split(sample + chr(code_point))) == 1
        )
        _char_class_cache[code_point] = next(matches)
    return _char_class_cache[code_points] if uncached else classes


def _split_trailing_whitespace(
    is_word_start: np.ndarray,
    is_boundary: np.ndarray,
    code_points: np.ndarray,
    is_space: np.ndarray,
) -> None:
    """Split off the last whitespace character before a word, and attach it to the word if it is an ASCII space."""
    is_last_space = is_space[:-1] & ~is_space[1:] & ~is_boundary[1:]
    is_word_start[:-1] |= is_last_space
    is_word_start[1:] &= ~(is_last_space & (code_points[:-1] == ord(" ")))


def _join_contractions(
    is_word_start: np.ndarray, is_boundary: np.ndarray, code_points: np.ndarray
) -> None:
    apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_boundary[matches + offset]
            ]
        is_word_start[matches + 1] = False
        is_word_start[matches + len(contraction)] = True
