"""Brute-force reference implementations of the iterative operators."""

import math
import statistics
from collections import defaultdict

import numpy as np


def components(nodes, edges):
    """Map each node to its connected component, as a frozenset of nodes."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((component_by_node[a], component_by_node[b]), key=len)
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    component_by_id = {id(members): members for members in component_by_node.values()}
    component_by_id = {
        key: frozenset(members) for key, members in component_by_id.items()
    }
    return {
        node: component_by_id[id(members)]
        for node, members in component_by_node.items()
    }


def within_edit_distance(a, b, max_edits):
    """Return whether the Levenshtein distance between ``a`` and ``b`` is at most ``max_edits``."""
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    if not a or not b:
        return len(a + b) <= max_edits
    suffix_pairs = ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    return max_edits > 0 and any(
        within_edit_distance(x, y, max_edits - 1) for x, y in suffix_pairs
    )


def trimmed(values):
    """Iteratively trim outliers beyond three standard deviations on the log scale.

    Return ``(input count, retained count, iterations, geometric mean, min, max)``.
    """
    retained, iterations = list(values), 0
    while True:
        logs = [math.log(value) for value in retained]
        mean = statistics.fmean(logs)
        threshold = (
            3 * statistics.stdev(logs) + 1e-13 if len(set(retained)) > 1 else math.inf
        )
        inliers = [
            value for value, log in zip(retained, logs) if abs(log - mean) <= threshold
        ]
        if len(inliers) == len(retained):
            return (
                len(values),
                len(retained),
                iterations,
                math.exp(mean),
                min(retained),
                max(retained),
            )
        retained, iterations = inliers, iterations + 1


def owner_effects(rows):
    """Fit ridge-regularised owner effects to ``(owner, item, value)`` rows with a dense solver."""
    owners = sorted({owner for owner, _, _ in rows})
    unknowns = [("owner", owner) for owner in owners] + list(
        {("item", row[1]) for row in rows}
    )
    index = {unknown: position for position, unknown in enumerate(unknowns)}
    matrix = np.diag([float(kind == "owner") for kind, _ in unknowns])
    rhs = np.zeros(len(unknowns))
    for owner, item, value in rows:
        positions = [index["owner", owner], index["item", item]]
        matrix[np.ix_(positions, positions)] += 1
        rhs[positions] += value
    return dict(zip(owners, np.linalg.solve(matrix, rhs)))


def group_by_key(pairs):
    """Group ``(key, value)`` pairs into a list of values per key."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups
