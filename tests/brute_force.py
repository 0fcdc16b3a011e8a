"""Brute-force reference implementations for verifying the distributed algorithms."""

from collections import defaultdict

import numpy as np


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def connected_components(edges):
    """Map each node to the set of nodes in its connected component."""
    components = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = components.get(a, frozenset([a])) | components.get(
                b, frozenset([b])
            )
            components.update(dict.fromkeys(merged, merged))
    return components


def page_rank(edges, damping=0.85):
    """Compute exact PageRank scores by solving a dense linear system."""
    node_index = {
        node: i
        for i, node in enumerate({endpoint for edge in edges for endpoint in edge[:2]})
    }
    num_nodes = len(node_index)
    transitions = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        transitions[node_index[target], node_index[source]] += weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    transitions /= transitions.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(num_nodes) - damping * transitions,
        np.full(num_nodes, (1 - damping) / num_nodes),
    )
    return dict(zip(node_index, scores, strict=True))


def roc_area(labels_and_scores):
    positives = [score for label, score in labels_and_scores if label]
    negatives = [score for label, score in labels_and_scores if not label]
    return np.mean([(p > n) + (p == n) / 2 for p in positives for n in negatives])


def collect_sets_by_key(rows):
    """Group rows by all columns but the last, and collect the last column's values into a set per key."""
    groups = defaultdict(set)
    for *key, value in rows:
        groups[key[0] if len(key) == 1 else tuple(key)].add(value)
    return dict(groups)
