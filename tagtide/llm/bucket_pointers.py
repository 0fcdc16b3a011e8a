"""Depth-limited suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import numpy as np

from tagtide.llm.arrays import run_start_mask, eight_byte_grams

GRAM_BYTES = 8

_WAVES = 4


def gram_offsets(length: int) -> list[int]:
    """Return the offsets of the grams that together cover exactly ``length`` bytes."""
    return [*range(0, length - GRAM_BYTES, GRAM_BYTES), length - GRAM_BYTES]


def rank_prefixes(raw: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Return the lexicographic dense rank of the ``length``-byte strings at ``starts``, which must be distinct."""
    grams = eight_byte_grams(raw, ">u8").astype(np.uint64)
    is_selected = np.zeros(len(raw), bool)
    is_selected[starts] = True
    order = _SuffixArray(grams, length).refine(is_selected)
    order = order[is_selected[order]]

    tied = np.arange(1, len(order))
    for offset in gram_offsets(length):
        tied = tied[grams[order[tied] + offset] == grams[order[tied - 1] + offset]]
    is_new_rank = np.ones(len(order), bool)
    is_new_rank[tied] = False
    dense_ranks = np.empty(len(raw), np.int64)
    dense_ranks[order] = np.cumsum(is_new_rank) - 1
    return dense_ranks[starts]


class _SuffixArray:
    """A partially sorted suffix array, partitioned into ordered buckets.

    ``pointer`` maps each suffix to the first rank of its bucket, and ``depth`` is that bucket's known common prefix
    length in bytes. Suffixes are initially bucketed by their first gram.
    """

    def __init__(self, grams: np.ndarray, length: int):
        self.length = length
        self.order = np.argsort(grams)
        self.pointer = np.full(len(grams) + length, -1)
        self.depth = np.full(len(grams) + length, GRAM_BYTES, np.int32)
        self._point(np.arange(len(grams)), self.order, grams[self.order])

    def refine(self, is_selected: np.ndarray) -> np.ndarray:
        """Return the suffix array with the selected suffixes sorted by at least their first ``length`` bytes.

        Buckets are refined in several passes. Pointers are updated immediately, so each pass sorts on the deeper
        buckets from earlier passes and needs fewer iterations.
        """
        buckets = self.pointer[self.order]
        n_selected = np.bincount(
            buckets[is_selected[self.order]], minlength=len(buckets)
        )
        ranks = np.flatnonzero(n_selected[buckets] > 1)
        pass_ids = buckets[ranks] * _WAVES // max(len(buckets), 1)
        for pass_id in range(_WAVES):
            tied_ranks = ranks[pass_ids == pass_id]
            while len(tied_ranks):
                tied_ranks = self._split(tied_ranks)
        return self.order

    def _split(self, ranks: np.ndarray) -> np.ndarray:
        """Sort whole buckets by the bucket pointer after their common prefix. Return the ranks that remain tied."""
        suffixes = self.order[ranks]
        successors = suffixes + self.depth[suffixes]
        keys = self.pointer[suffixes] * len(self.pointer) + self.pointer[successors]
        self.depth[suffixes] = np.minimum(
            self.depth[suffixes] + self.depth[successors], self.length
        )

        sort_indices = np.argsort(keys)
        self.order[ranks] = suffixes = suffixes[sort_indices]
        is_bucket_start = self._point(ranks, suffixes, keys[sort_indices])
        is_singleton = is_bucket_start & np.append(is_bucket_start[1:], True)
        return ranks[~is_singleton & (self.depth[suffixes] < self.length)]

    def _point(
        self, ranks: np.ndarray, suffixes: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        is_bucket_start = run_start_mask(keys)
        self.pointer[suffixes] = np.maximum.accumulate(ranks * is_bucket_start)
        return is_bucket_start
