"""Split texts into segments so that identical byte windows always fall in segments with the same anchor.

A window's anchor is its minimizer: the minimum hash of its fixed-length substrings. It depends only on the window's
bytes, and adjacent windows usually share it, so a run of windows can be shuffled as a single text segment.
"""

from typing import NamedTuple

import numpy as np

from tagtide.llm.arrays import (
    Texts,
    run_start_mask,
    eight_byte_grams,
    sizes_to_indices,
    mix64,
)
from tagtide.llm.bucket_pointers import GRAM_BYTES, gram_offsets

MIN_WINDOW_BYTES = 2 * GRAM_BYTES
MAX_WINDOWS_PER_SEGMENT = 32

_TILE_SIZE = 2**15


class Segments(NamedTuple):
    """Ordered runs of up to :data:`MAX_WINDOWS_PER_SEGMENT` consecutive windows, each within a single text."""

    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray


def build_anchored_segments(texts: Texts, length: int) -> Segments:
    """Assign every window of ``length`` bytes to exactly one segment."""
    grams = eight_byte_grams(texts.raw)
    start_limits = np.maximum(texts.bounds[1:] - length + 1, texts.bounds[:-1])
    is_boundary = np.zeros(len(grams) + 1, bool)
    is_boundary[texts.bounds] = is_boundary[start_limits] = True

    n_positions = len(grams) - length + 1
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for base in range(0, n_positions, _TILE_SIZE):
        minimizers = _find_minimizers(
            grams[base : min(base + _TILE_SIZE, n_positions) + length - GRAM_BYTES],
            length,
        )
        run_starts = np.flatnonzero(
            run_start_mask(minimizers) | is_boundary[base : base + len(minimizers)]
        )
        starts.append(run_starts + base)
        anchors.append(minimizers[run_starts])
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)

    run_lengths = np.diff(starts, append=n_positions) * (
        starts < start_limits[texts.owners(starts)]
    )
    run_indices, segment_indices = sizes_to_indices(
        -(-run_lengths // MAX_WINDOWS_PER_SEGMENT)
    )
    segment_offsets = segment_indices * MAX_WINDOWS_PER_SEGMENT
    n_windows = np.minimum(
        run_lengths[run_indices] - segment_offsets, MAX_WINDOWS_PER_SEGMENT
    )
    return Segments(
        starts[run_indices] + segment_offsets, n_windows, mix64(anchors[run_indices])
    )


def hash_windows(texts: Texts, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the full window at each offset in ``starts``."""
    grams = eight_byte_grams(texts.raw)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in gram_offsets(length):
        hashes = mix64(hashes + mix64(grams[starts + offset]))
    return hashes


def _find_minimizers(grams: np.ndarray, length: int) -> np.ndarray:
    """Return each window's minimizer. Substrings span about half a window, so they rarely repeat by chance."""
    n_candidates = min(length * 11 // 20, MAX_WINDOWS_PER_SEGMENT)
    offsets = gram_offsets(length - n_candidates + 1)
    gram_hashes = mix64(grams)
    hashes = np.zeros(len(grams) - offsets[-1], np.uint64)
    for offset in offsets:
        hashes += gram_hashes[offset : offset + len(hashes)]
        hashes *= np.uint64(0xD6E8FEB86659FD93)

    n_covered = 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered += step
    return hashes
