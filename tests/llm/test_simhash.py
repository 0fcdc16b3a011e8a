from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tagtide.llm import pigeonring, plans
from tagtide.llm.pigeonring import Ring, find_hamming_edges
from tagtide.llm.simhash import find_near_duplicates
from tests.helpers import make_df
from tests.llm.corpus import (
    assert_df_rows_equal,
    make_edge_case_rows,
    make_documents_df,
    generate_text,
)


def signed(value):
    return value - (value >> 63 << 64)


def compute_simhash(text, shingle_size=3):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def compute_expected_clusters(rows):
    doc_fingerprints = [(doc_id, compute_simhash(text)) for doc_id, text in rows]
    fingerprints = [fingerprint for _, fingerprint in doc_fingerprints]
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    for doc_id, fingerprint in doc_fingerprints:
        yield doc_id, fingerprint, min(
            i
            for i, other in doc_fingerprints
            if other in components[fingerprint] and i is not None
        )


def test_all_differences_up_to_three_bits_pass_key_and_chain_filters():
    ring = Ring(3)
    patterns = [
        sum(1 << bit for bit in bits)
        for size in range(4)
        for bits in combinations(range(64), size)
    ]
    differences = np.array(patterns, np.uint64).view(np.int64)
    matched = np.zeros(len(differences), bool)
    for start, mask in ring.keys():
        candidate_indices = np.flatnonzero(differences & mask == 0)
        matched[
            candidate_indices[
                ring.within_budgets(differences[candidate_indices], start)
            ]
        ] = True
    assert matched.all()


def test_prunes_chain_over_threshold_even_within_max_distance():
    third_segment_diff = np.array([0b111 << 32])
    assert [
        len(Ring(3).within_budgets(third_segment_diff, start)) for start in range(4)
    ] == [0, 0, 0, 1]


@pytest.mark.parametrize(
    ("distance", "block_size"), [(0, 512), (1, 512), (3, 512), (3, 7), (6, 20)]
)
def test_hamming_edge_components_match_brute_force(spark, distance, block_size):
    rng = Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(6)]
    for _ in range(700):
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 2))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = sorted(set(map(signed, fingerprints)))
    edges_df = find_hamming_edges(
        make_df(spark, [(value,) for value in fingerprints], "fingerprint bigint"),
        distance,
        block_size,
    )
    assert find_connected_components(
        fingerprints, edges_df.collect()
    ) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_mask_extension_covers_all_differences_and_terminates(distance):
    ring = Ring(distance)
    for _, mask in ring.keys():
        while (
            len(unmasked_bits := [bit for bit in range(64) if not mask >> bit & 1])
            > distance
        ):
            extended_masks = ring.longer_masks(mask)
            differences = np.array(
                [
                    signed(sum(1 << bit for bit in bits))
                    for bits in combinations(unmasked_bits, distance)
                ]
            )
            assert (
                (differences[:, None] & np.array(extended_masks) == 0).any(axis=1).all()
            )
            assert len(extended_masks) <= ring.fan_out
            assert all(
                extended_mask & mask == mask != extended_mask
                for extended_mask in extended_masks
            )
            mask = extended_masks[0]


def test_splits_skewed_bucket_and_preserves_components(spark):
    rng, ring, block_size = Random(0), Ring(3), 2
    base_fingerprint = rng.getrandbits(64)
    bit_flips = (rng.sample(range(32, 64), rng.randint(2, 7)) for _ in range(500))
    fingerprints = sorted(
        {signed(base_fingerprint ^ sum(1 << bit for bit in bits)) for bits in bit_flips}
    )
    fingerprints_df = make_df(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    expected = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    assert 100 < len(set(expected.values())) < 400
    assert (
        find_connected_components(
            fingerprints, find_hamming_edges(fingerprints_df, 3, block_size).collect()
        )
        == expected
    )

    max_bucket_size = ring.fan_out * block_size
    bucket_sizes_df = (
        pigeonring._assign_buckets(fingerprints_df, ring, max_bucket_size)
        .groupBy("bucket")
        .count()
    )
    assert bucket_sizes_df.filter(f"count > {max_bucket_size}").isEmpty()


def test_handles_edge_cases_and_large_near_duplicate_cluster(spark):
    original = generate_text("original", 900)
    rows = make_edge_case_rows() + [
        (100 + n, f"{original} {generate_text(n % 150, n % 5)}") for n in range(300)
    ]
    expected = [
        (doc_id, signed(fingerprint), cluster_id)
        for doc_id, fingerprint, cluster_id in compute_expected_clusters(rows)
    ]
    assert sum(cluster_id == 100 for *_, cluster_id in expected) > 250
    assert_df_rows_equal(find_near_duplicates(make_documents_df(spark, rows)), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_sample_document_clusters_match_brute_force(spark, sample_dir, sample_texts):
    expected = [
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in compute_expected_clusters(sample_texts)
    ]
    assert_df_rows_equal(plans.find_simhash_components(spark, sample_dir), expected)
