"""Chosen Path trees over MinHash signatures, based on Christiani, Pagh and Sivertsen (2018).

Each set has a signature of ``NUM_PERMUTATIONS`` MinHash values, each of which matches another set's with probability
equal to their Jaccard similarity. Every tree node hashes its own path to sample ``1 / threshold`` signature
positions on average. For each sampled position, it routes a set to the child keyed by the set's value there. Two
sets at the threshold therefore share one child on average, while dissimilar sets quickly diverge.
"""

import math

import numpy as np
import pyarrow as pa

from callcast.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from callcast.llm.words import karp_rabin_hash, spaced_words
from callcast.operators.components import find_component_roots

NUM_PERMUTATIONS = 128
_MULTIPLIERS = mix64(
    np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64) * GOLDEN_RATIO_64
).astype(np.uint32) | np.uint32(1)
_MATRIX_CELLS = 2**22


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes. Short texts give one, or none if wordless."""
    words, offsets = spaced_words(texts)
    lengths = np.minimum(np.diff(offsets), shingle_size)
    counts = np.where(lengths > 0, np.diff(offsets) - lengths + 1, 0)
    shingles = mix64(
        karp_rabin_hash(
            words, concat_ranges(offsets[:-1], counts), np.repeat(lengths, counts)
        )
    )
    sorted_shingles = map(np.sort, np.split(shingles, lengths_to_offsets(counts)[1:-1]))
    return [
        np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        for hashes in sorted_shingles
    ]


def compute_minhash_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Compute ``NUM_PERMUTATIONS`` MinHash values per set, keeping the low 16 bits. Empty sets get all zeros."""
    offsets = lengths_to_offsets([len(members) for members in sets])
    non_empty = np.flatnonzero(np.diff(offsets))
    members = np.concatenate(sets).astype(np.uint32)
    signatures = np.zeros((len(sets), NUM_PERMUTATIONS), "<u2")
    for i, multiplier in enumerate(_MULTIPLIERS):
        signatures[non_empty, i] = np.minimum.reduceat(
            members * multiplier, offsets[non_empty]
        )
    return signatures


def expand_nodes(
    signatures: np.ndarray,
    rows: np.ndarray,
    nodes: np.ndarray,
    levels: int,
    threshold: float,
) -> tuple:
    """Route the given ``rows`` of ``signatures`` down ``levels`` tree levels and return the new rows and nodes."""
    extra_prob, min_branches = math.modf(1 / threshold)
    for _ in range(levels):
        fanout = int(min_branches) + (
            mix64(nodes + GOLDEN_RATIO_64) < extra_prob * 2.0**64
        )
        rows = np.repeat(rows, fanout)
        nodes = np.repeat(nodes, fanout)
        branch_ids = concat_ranges(2, fanout)
        branch_hashes = mix64(nodes + branch_ids.astype(np.uint64) * GOLDEN_RATIO_64)
        nodes = mix64(
            branch_hashes
            + signatures[rows, branch_hashes % np.uint64(NUM_PERMUTATIONS)]
        )
    return rows, nodes


def required_tree_count(threshold: float, depth: int, recall: float) -> int:
    """Return how many trees a pair at the threshold needs to share a node at ``depth`` with probability ``recall``."""
    match_counts = np.arange(NUM_PERMUTATIONS + 1)
    match_pmf = [
        math.comb(NUM_PERMUTATIONS, n)
        * threshold**n
        * (1 - threshold) ** (NUM_PERMUTATIONS - n)
        for n in range(NUM_PERMUTATIONS + 1)
    ]
    extra_prob, min_branches = math.modf(1 / threshold)
    collision_prob = np.ones(NUM_PERMUTATIONS + 1)
    for _ in range(depth):
        miss_prob = 1 - match_counts / NUM_PERMUTATIONS * collision_prob
        collision_prob = 1 - miss_prob**min_branches * (
            1 - extra_prob + extra_prob * miss_prob
        )
    for num_trees in range(1, 10_000):
        if 1 - np.dot(match_pmf, (1 - collision_prob) ** num_trees) >= recall:
            return num_trees
    raise ValueError(f"No number of trees reaches a recall of {recall}.")


def cluster_by_jaccard(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Link sets with Jaccard similarity >= ``threshold``; return the lowest index in each set's connected component.

    Intersection sizes are computed by multiplying the incidence matrix of shared members by its transpose, in blocks.
    """
    sizes = np.array([len(members) for members in sets])
    members = np.concatenate(sets)
    order = np.argsort(members)
    is_duplicate = np.concatenate(
        [[False], members[order[1:]] == members[order[:-1]], [False]]
    )
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    rows = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

    intersections = np.zeros((len(sets), len(sets)))
    block_width = max(_MATRIX_CELLS // len(sets), 1)
    for start in range(0, columns.max(initial=-1) + 1, block_width):
        block = slice(*np.searchsorted(columns, [start, start + block_width]))
        matrix = np.zeros((len(sets), columns[block][-1] - start + 1), np.float32)
        matrix[rows[block], columns[block] - start] = 1
        intersections += matrix @ matrix.T
    adjacency = intersections / (sizes[:, None] + sizes - intersections) >= threshold
    return find_component_roots(len(sets), np.argwhere(np.triu(adjacency, 1)))
