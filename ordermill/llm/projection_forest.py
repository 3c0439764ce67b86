"""Random-projection spill trees (Liu et al., 2004; Dasgupta and Freund, 2008).

Each node splits its vectors at the median along a random direction, and vectors close to the split
go to both children. Medians are estimated from a bounded sample, and a node with too few samples
inherits them from its nearest fitted ancestor. A tree of any depth is therefore a small model that
routes each vector independently.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from ordermill.llm.arrays import splitmix64

_DIRECTIONS_PER_LEVEL = 4
_FITTED_LEVELS = 7
_MIN_SAMPLES_TO_FIT = 16
# Half-width of the overlap, in standard deviations: about 6% of a node's vectors go to both children.
_SPILL = 0.08
_PROBES = 2000


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector by a power of two so that squaring cannot overflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(
        min=np.finfo(float).tiny
    )


@dataclass(frozen=True)
class Tree:
    """A spill tree with binary-heap node numbering. `centres` and `margins` have a row per fitted node."""

    depth: int
    directions: np.ndarray
    centres: np.ndarray
    margins: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int, rng: np.random.Generator) -> Tree:
        directions = rng.normal(size=(sample.shape[1], depth * _DIRECTIONS_PER_LEVEL))
        levels = min(depth, _FITTED_LEVELS)
        tree = cls(
            depth,
            directions,
            *np.zeros((2, 2**levels, directions.shape[1]), np.float32),
        )
        projections = sample @ directions
        rows = np.arange(len(sample))
        nodes = np.ones(len(sample), np.int64)
        for level in range(levels):
            for node in range(2**level, 2 ** (level + 1)):
                node_projections = projections[rows[nodes == node]]
                can_fit = len(node_projections) >= _MIN_SAMPLES_TO_FIT
                tree.centres[node] = (
                    np.median(node_projections, axis=0)
                    if can_fit
                    else tree.centres[node // 2]
                )
                tree.margins[node] = (
                    _SPILL * node_projections.std(axis=0)
                    if can_fit
                    else tree.margins[node // 2]
                )
            rows, nodes = tree._descend(projections, rows, nodes, level)
        return tree

    def _descend(
        self, projections: np.ndarray, rows: np.ndarray, nodes: np.ndarray, level: int
    ) -> tuple[np.ndarray, np.ndarray]:
        hash_bucket = (splitmix64(nodes) % _DIRECTIONS_PER_LEVEL).astype(np.int64)
        direction = level * _DIRECTIONS_PER_LEVEL + hash_bucket
        fitted_nodes = nodes >> max(0, level + 1 - _FITTED_LEVELS)
        offset = projections[rows, direction] - self.centres[fitted_nodes, direction]
        margin = self.margins[fitted_nodes, direction]
        left, right = offset <= margin, offset > -margin
        return np.append(rows[left], rows[right]), np.append(
            2 * nodes[left], 2 * nodes[right] + 1
        )

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return paired row indices and leaf ids for unit `vectors`. Every row reaches at least one leaf."""
        projections = vectors @ self.directions
        rows = np.arange(len(vectors))
        nodes = np.ones(len(vectors), np.int64)
        for level in range(self.depth):
            rows, nodes = self._descend(projections, rows, nodes, level)
        return rows, nodes


def build_forest(
    sample: np.ndarray,
    n_vectors: int,
    leaf_size: int,
    threshold: float,
    target_recall: float,
    seed: int,
) -> list[Tree]:
    """Build trees sized for `n_vectors` until they reach `target_recall` on the hardest matching pairs.

    Recall is measured on probes: sample vectors paired with synthetic neighbours whose cosine similarity
    is exactly `threshold`. Near-duplicates are removed from the sample first, because a large cluster
    of them would skew every split towards itself.
    """
    rng = np.random.default_rng(seed)
    sample = l2_normalize(sample)
    sample = sample[~np.triu(sample @ sample.T >= threshold, 1).any(axis=0)]
    probes = sample[rng.integers(len(sample), size=_PROBES)]
    noise = rng.normal(size=probes.shape)
    noise = l2_normalize(noise - probes * (noise * probes).sum(axis=1, keepdims=True))
    neighbours = l2_normalize(threshold * probes + math.sqrt(1 - threshold**2) * noise)

    depth = max(0, math.ceil(math.log2(n_vectors / leaf_size)))
    trees, recalled_probes = [], set()
    while len(recalled_probes) < target_recall * _PROBES:
        trees.append(tree := Tree.fit(sample, depth, rng))
        collisions = set(zip(*tree.leaves(probes))) & set(zip(*tree.leaves(neighbours)))
        recalled_probes.update(probe for probe, _ in collisions)
    return trees
