"""Tokenization and feature extraction for the secret tagger: token shape, context and document-level features."""

import string

import numpy as np

from tagtide.llm.arrays import (
    Ranges,
    Texts,
    run_start_mask,
    eight_byte_grams,
    mix64,
    segmented_sum,
)

# Each byte has either a token class or a gap (separator) class. Classes are bit flags, ORed per token or gap.
_HEX_LETTER, _LOWER, _UPPER, _DIGIT, _FOREIGN = (1 << bit for bit in range(5))
_BLANK, _BREAK, _ASSIGN, _QUOTE, _JOINER, _MARK = (1 << bit for bit in range(6))
_TOKEN_KINDS = {
    **dict.fromkeys(range(128, 256), _FOREIGN),
    **dict.fromkeys(string.ascii_lowercase.encode(), _LOWER),
    **dict.fromkeys(b"abcdef", _HEX_LETTER),
    **dict.fromkeys(string.ascii_uppercase.encode(), _UPPER),
    **dict.fromkeys(string.digits.encode(), _DIGIT),
}
_GAP_KINDS = {
    **dict.fromkeys(_TOKEN_KINDS, 0),
    **dict.fromkeys(b" \t", _BLANK),
    **dict.fromkeys(b"\r\n", _BREAK),
    **dict.fromkeys(b"=:", _ASSIGN),
    **dict.fromkeys(b"\"'`", _QUOTE),
    **dict.fromkeys(b"-_./+", _JOINER),
}
_TOKEN_TABLE = bytes(_TOKEN_KINDS.get(byte, 0) for byte in range(256))
_GAP_TABLE = bytes(_GAP_KINDS.get(byte, _MARK) for byte in range(256))

_LENGTH_BINS = np.digitize(np.arange(49), [3, 5, 8, 12, 16, 20, 24, 32, 48])
_TRANSITION_BINS = np.digitize(np.arange(13), [2, 3, 5, 8, 12])
_RATIO_BIN_EDGES = [0.005, 0.03, 0.15]
_WORD_HASH_BITS = 15
_MAX_WORD_BYTES = 14
_PREFIX_MASKS = np.array(
    [256 ** min(size, 8) - 1 for size in range(_MAX_WORD_BYTES + 1)] + [0], np.uint64
)

_N_SHAPES = 32 * (_LENGTH_BINS[-1] + 1) * (_TRANSITION_BINS[-1] + 1)
_N_GAP_TYPES = 64
_N_WORD_BUCKETS = 2**_WORD_HASH_BITS

# Cardinality of each feature template.
_FEATURE_TEMPLATE_SIZES = {
    "shape": _N_SHAPES,
    "word": _N_WORD_BUCKETS,
    "gap_before": _N_GAP_TYPES,
    "gap_after": _N_GAP_TYPES,
    "word_before": 2 * _N_WORD_BUCKETS,
    "second_word_before": _N_WORD_BUCKETS,
    "shape_before": 2 * _N_SHAPES,
    "shape_after": 2 * _N_SHAPES,
    "file": (len(_RATIO_BIN_EDGES) + 1) ** 2,
}
N_FEATURES = sum(_FEATURE_TEMPLATE_SIZES.values())


def extract_token_features(texts: Texts) -> tuple[Ranges, np.ndarray]:
    """Return the alphanumeric token ranges and their feature indices, with one row per feature template."""
    byte_classes = texts.classes(_TOKEN_TABLE)
    tokens = texts.runs(byte_classes != 0)
    first_tokens = tokens.bounds[:-1][tokens.counts > 0]
    last_tokens = tokens.bounds[1:][tokens.counts > 0] - 1

    def lag(values: np.ndarray, default: int = 0) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[first_tokens] = default
        return shifted

    def lead(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, -1)
        shifted[last_tokens] = 0
        return shifted

    def bin_ratio(token_mask: np.ndarray) -> np.ndarray:
        return np.digitize(
            segmented_sum(token_mask, tokens.bounds) / tokens.counts.clip(1),
            _RATIO_BIN_EDGES,
        )

    shapes = _encode_shapes(byte_classes, tokens)
    word_hashes = _hash_words(texts, tokens)
    gaps = np.bitwise_or.reduceat(texts.classes(_GAP_TABLE), tokens.starts)
    gaps[last_tokens] = _BREAK
    is_assignment = gaps & _ASSIGN != 0
    is_joiner = gaps == _JOINER
    doc_features = bin_ratio(is_assignment) * (len(_RATIO_BIN_EDGES) + 1) + bin_ratio(
        shapes & _DIGIT != 0
    )
    template_values = {
        "shape": shapes,
        "word": word_hashes,
        "gap_before": lag(gaps, _BREAK),
        "gap_after": gaps,
        "word_before": lag(2 * word_hashes + is_assignment),
        "second_word_before": lag(lag(word_hashes)),
        "shape_before": lag(2 * shapes + is_joiner),
        "shape_after": 2 * lead(shapes) + is_joiner,
        "file": np.repeat(doc_features, tokens.counts),
    }
    features = np.stack([template_values[name] for name in _FEATURE_TEMPLATE_SIZES])
    features += np.cumsum([0, *_FEATURE_TEMPLATE_SIZES.values()])[:-1, None]
    return tokens, features


def _encode_shapes(byte_classes: np.ndarray, tokens: Ranges) -> np.ndarray:
    """Encode each token's byte classes, binned length and binned count of uppercase or digit runs as a shape id."""
    upper_or_digit = byte_classes & (_UPPER | _DIGIT)
    is_run_start = run_start_mask(upper_or_digit)
    is_run_start[tokens.starts] = True
    token_indices = (
        np.searchsorted(
            tokens.starts, np.flatnonzero(is_run_start & (upper_or_digit != 0)), "right"
        )
        - 1
    )
    run_bin = _TRANSITION_BINS.take(
        np.bincount(token_indices, minlength=len(tokens.starts)), mode="clip"
    )
    len_bin = _LENGTH_BINS.take(tokens.ends - tokens.starts, mode="clip")
    return (
        len_bin * (_TRANSITION_BINS[-1] + 1) + run_bin
    ) * 32 + np.bitwise_or.reduceat(byte_classes, tokens.starts)


def _hash_words(texts: Texts, tokens: Ranges) -> np.ndarray:
    """Hash each token's lowercased prefix of up to eight bytes. Tokens over ``_MAX_WORD_BYTES`` share one bucket."""
    prefixes = eight_byte_grams(texts.raw.lower())[tokens.starts]
    prefixes &= _PREFIX_MASKS.take(tokens.ends - tokens.starts, mode="clip")
    return (mix64(prefixes) >> np.uint64(64 - _WORD_HASH_BITS)).astype(np.int64)
