"""Hamming distance self-join on 64-bit fingerprints, using the pigeonring principle (Qin and Xiao, 2018).

Each fingerprint is split into a ring of ``m = distance + 1`` segments. If two fingerprints are within the distance,
there is a starting segment from which every chain of ``n`` consecutive segments differs in at most
``n * distance / m`` bits. The first two chain lengths (zero differing bits, then at most one) define the shuffle key.
Longer chains prune candidate pairs within a bucket, and the full ring is the exact Hamming distance check.

Large clusters of near-duplicates cause bucket skew. Oversized buckets are repeatedly split with longer keys until
their size is bounded. The work therefore scales linearly with the input regardless of skew, and no match is missed.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tagtide.functions.columns import alias_columns
from tagtide.llm.arrays import sizes_to_indices
from tagtide.llm.tasks import prepare_workers
from tagtide.operators.basic import union_all
from tagtide.operators.skew import skew_join
from tagtide.workspace import materialize

FINGERPRINT_BITS = 64

_SECOND_SEGMENT_PARTS = 4
_MIN_MATCHING_PARTS = 3


@dataclass(frozen=True)
class Ring:
    """Segment layout and chain thresholds for a maximum Hamming ``distance``."""

    distance: int

    @property
    def size(self) -> int:
        """The number of segments."""
        return self.distance + 1

    @property
    def fan_out(self) -> int:
        """The maximum number of masks returned by :meth:`longer_masks`."""
        return math.comb(self.distance + _MIN_MATCHING_PARTS, self.distance)

    def keys(self) -> list[tuple[int, int]]:
        """Return (chain start, mask) blocking keys such that every matching pair agrees on at least one mask.

        The second segment of a chain differs in at most one bit, so all but one of its parts must match exactly.
        """
        if not self.distance:
            return [(0, _bit_mask(self._bits(0)))]
        return [
            (
                start,
                _bit_mask(self._bits(start))
                | (_bit_mask(self._bits(start + 1)) & ~_bit_mask(part)),
            )
            for start in range(self.size)
            for part in np.array_split(self._bits(start + 1), _SECOND_SEGMENT_PARTS)
            if len(part)
        ]

    def longer_masks(self, mask: int) -> list[int]:
        """Return extended masks such that every matching pair that agrees on ``mask`` agrees on at least one.

        The bits outside ``mask`` are split round-robin into parts, and each differing bit affects only one part.
        There must be more than ``distance`` bits outside ``mask``.
        """
        free_bits = [bit for bit in range(FINGERPRINT_BITS) if not mask >> bit & 1]
        n_parts = min(self.distance + _MIN_MATCHING_PARTS, len(free_bits))
        parts = [_bit_mask(free_bits[offset::n_parts]) for offset in range(n_parts)]
        return [
            ~sum(excluded_parts)
            for excluded_parts in combinations(parts, self.distance)
        ]

    def within_budgets(self, xor_values: np.ndarray, start: int) -> np.ndarray:
        """Return indices of XORed pairs whose chains from ``start`` are all within their proportional thresholds."""
        candidates = np.arange(len(xor_values))
        chain_mask = 0
        for length in range(1, self.size + 1):
            chain_mask |= _bit_mask(self._bits(start + length - 1))
            chain_distances = np.bitwise_count(
                (xor_values[candidates] & chain_mask).view(np.uint64)
            )
            candidates = candidates[
                chain_distances <= length * self.distance // self.size
            ]
        return candidates

    def _bits(self, segment: int) -> range:
        segment %= self.size
        return range(
            segment * FINGERPRINT_BITS // self.size,
            (segment + 1) * FINGERPRINT_BITS // self.size,
        )


def find_hamming_edges(
    fingerprints: DataFrame, distance: int, block_size: int = 512
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting distinct ``fingerprint`` values that match directly or transitively.

    Two fingerprints match if they differ in at most ``distance`` bits. Each task emits a spanning forest of its
    matches, so the edge count stays linear for dense clusters. Buckets larger than ``block_size`` are split into
    blocks, and every pair of blocks is compared as a separate tile, so no candidate pair is skipped.
    """
    if not 0 <= distance < FINGERPRINT_BITS:
        raise ValueError(f"distance must be from 0 to {FINGERPRINT_BITS - 1}")
    prepare_workers(fingerprints.sparkSession)
    ring = Ring(distance)
    fingerprint = col("fingerprint")
    n_blocks = ceil(col("count") / block_size)
    block = pmod(xxhash64(fingerprint), n_blocks)
    other_block = col("other")
    tiles = (
        _assign_buckets(fingerprints, ring, ring.fan_out * block_size)
        .withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
        .groupBy(
            "start", "bucket", least(block, other_block), greatest(block, other_block)
        )
        .agg(collect_list(fingerprint).alias("members"))
        .select("start", "members")
    )
    return tiles.mapInArrow(partial(_link_tiles, ring), "a bigint, b bigint")


def _assign_buckets(
    fingerprints: DataFrame, ring: Ring, max_bucket_size: int
) -> DataFrame:
    """Return one row per ``fingerprint`` and non-singleton ``bucket``, with the chain ``start`` and bucket ``count``.

    Buckets larger than ``max_bucket_size`` are split using longer masks. Only masks are collected to the driver, and
    their number is bounded by the ring alone. At distance 3 each split halves the bits outside the mask, so two
    splits leave at most 512 members per bucket.
    """
    fingerprint = col("fingerprint")
    mask = col("mask")
    keys = (
        struct(*alias_columns(start=lit(start), mask=lit(m).cast("bigint")))
        for start, m in ring.keys()
    )
    entries = fingerprints.select(fingerprint, inline(array(*keys)))
    is_oversized = (col("count") > max_bucket_size) & (
        bit_count(mask) < FINGERPRINT_BITS - ring.distance
    )
    assigned_dfs = []
    while True:
        entries = entries.withColumn(
            "bucket", xxhash64("start", mask, fingerprint.bitwiseAND(mask))
        )
        bucket_sizes = materialize(
            entries.groupBy("bucket", "mask").count().filter(col("count") > 1)
        )
        members = skew_join(entries, bucket_sizes, ["bucket", "mask"])
        assigned_dfs.append(members.filter(~is_oversized))
        oversized_masks = (
            bucket_sizes.filter(is_oversized).select(mask).distinct().collect()
        )
        if not oversized_masks:
            return union_all(assigned_dfs)
        extensions = [
            {"mask": row.mask, "longer": ring.longer_masks(row.mask)}
            for row in oversized_masks
        ]
        oversized = materialize(
            members.filter(is_oversized).select(fingerprint, "start", mask)
        )
        extended = oversized.join(
            fingerprints.sparkSession.createDataFrame(pa.Table.from_pylist(extensions)),
            "mask",
        )
        entries = extended.select(fingerprint, "start", explode("longer").alias("mask"))


def _link_tiles(
    ring: Ring, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = batch["start"].to_numpy()
        for start in np.unique(starts).tolist():
            yield _build_spanning_forest(
                ring, start, batch["members"].filter(starts == start)
            )


def _build_spanning_forest(
    ring: Ring, start: int, tiles: pa.ListArray
) -> pa.RecordBatch:
    """Compare all pairs in each tile by increasing offset, merge matches with union-find, and return the edges."""
    members = tiles.flatten().to_numpy()
    sizes = tiles.value_lengths().to_numpy()
    tile_ids, positions = sizes_to_indices(sizes)
    max_offsets = sizes[tile_ids] - positions - 1
    parents = np.arange(len(members))
    active, offset = np.flatnonzero(max_offsets), 1
    while len(active):
        matched = active[
            ring.within_budgets(members[active] ^ members[active + offset], start)
        ]
        _union_sets(parents, matched, matched + offset)
        offset += 1
        active = active[max_offsets[active] >= offset]

    children = np.flatnonzero(parents != np.arange(len(members)))
    return pa.record_batch(
        {"a": members[children], "b": members[_find_roots(parents, children)]}
    )


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while not np.array_equal(grandparents := parents[parents[nodes]], parents[nodes]):
        parents[nodes] = grandparents
    return grandparents


def _bit_mask(bits: Iterable[int]) -> int:
    """Return a signed 64-bit integer with only the given bits set."""
    unsigned = sum(1 << int(bit) for bit in bits)
    return unsigned - ((unsigned >> (FINGERPRINT_BITS - 1)) << FINGERPRINT_BITS)
