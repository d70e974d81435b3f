"""A forest of random-projection spill trees over unit vectors.

Each tree level projects onto a random direction, and each node splits at the mean projection.
Vectors near a split are routed to both children (Liu et al., 2004). The forest is fitted on a
sample and is small enough for every task to route vectors through it locally.
"""

import math
from dataclasses import dataclass

import numpy as np

_MIN_NODE_SAMPLE = 32
_FITTED_LEVELS = 7
_MIN_DEPTH = 2
_NODE_BITS = 48
_N_PROBES = 4000
_SAFETY_MARGIN = 1e-9


@dataclass(frozen=True)
class ForestSettings:
    """Configuration for building a forest.

    Tree depth targets ``leaf_size`` vectors per leaf, and splits overlap by ``spill`` standard
    deviations on each side. At least ``min_trees`` trees are built, and more are added until pairs
    exactly at the similarity threshold reach the target ``recall``; closer pairs have higher
    recall. Splits are fitted on at most ``sample_size`` vectors. Each vector is replicated to many
    leaves, so leaves are searched in passes that shuffle ``pass_bytes`` or twice the input size,
    whichever is larger.
    """

    leaf_size: int = 1024
    spill: float = 0.1
    min_trees: int = 8
    recall: float = 0.995
    sample_size: int = 4096
    pass_bytes: int = 4 << 30
    seed: int = 0


@dataclass(frozen=True, eq=False)
class Tree:
    """A spill tree with one projection direction and margin per level.

    The root is node 1, and node n has children 2n and 2n + 1.
    """

    directions: np.ndarray
    margins: np.ndarray
    splits: np.ndarray

    @classmethod
    def grow(
        cls, sample: np.ndarray, depth: int, spill: float, rng: np.random.Generator
    ) -> "Tree":
        """Fit a tree on ``sample``. Nodes with too few samples split at their parent's mean."""
        directions = rng.standard_normal((sample.shape[1], depth))
        projections = sample @ directions
        splits = np.zeros((2 << _FITTED_LEVELS, depth))

        def fit_node(node: int, points: np.ndarray) -> None:
            level = node.bit_length() - 1
            splits[node] = (
                points.mean(0) if len(points) >= _MIN_NODE_SAMPLE else splits[node // 2]
            )
            if level < min(_FITTED_LEVELS, depth - 1):
                left_mask = points[:, level] <= splits[node, level]
                fit_node(2 * node, points[left_mask])
                fit_node(2 * node + 1, points[~left_mask])

        fit_node(1, projections)
        stddev = (
            projections.std(0) if len(sample) >= _MIN_NODE_SAMPLE else np.ones(depth)
        )
        return cls(directions, spill * stddev, splits)

    def leaves(self, *matrices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and leaf IDs where the row's vector in every matrix reaches the leaf."""
        projections = np.stack([vectors @ self.directions for vectors in matrices])
        low, high = projections.min(0), projections.max(0)
        rows = np.arange(len(low))
        nodes = np.ones(len(low), np.int64)
        for level, margin in enumerate(self.margins):
            split = self.splits[nodes >> max(level - _FITTED_LEVELS, 0), level]
            left_mask = high[rows, level] <= split + margin
            right_mask = low[rows, level] >= split - margin
            rows = np.concatenate([rows[left_mask], rows[right_mask]])
            nodes = np.concatenate([2 * nodes[left_mask], 2 * nodes[right_mask] + 1])
        return rows, nodes


@dataclass(frozen=True, eq=False)
class Forest:
    """Spill trees and the centroids (``centres``) of the sample's large near-duplicate clusters."""

    trees: list[Tree]
    centres: np.ndarray
    threshold: float

    @classmethod
    def grow(
        cls,
        sample: np.ndarray,
        n_vectors: int,
        threshold: float,
        settings: ForestSettings,
    ) -> "Forest":
        """Fit a forest, deduplicating the sample so splits don't bisect near-duplicate clusters."""
        representatives = _find_first_similar(sample, threshold)
        large_clusters = np.flatnonzero(
            np.bincount(representatives) >= _MIN_NODE_SAMPLE
        )
        centroids = np.array(
            [sample[representatives == idx].mean(0) for idx in large_clusters]
        )
        sample = sample[representatives == np.arange(len(sample))]

        rng = np.random.default_rng(settings.seed)
        reduction_factor = 2 / (1 + math.erf(settings.spill / math.sqrt(2)))
        depth = max(
            math.ceil(math.log(n_vectors / settings.leaf_size, reduction_factor)),
            _MIN_DEPTH,
        )
        probe_pairs = _generate_pairs_at_cosine(
            threshold, sample[rng.integers(len(sample), size=_N_PROBES)], rng
        )
        trees, shares_leaf = [], np.zeros(_N_PROBES, bool)
        while len(trees) < settings.min_trees or shares_leaf.mean() < settings.recall:
            trees.append(Tree.grow(sample, depth, settings.spill, rng))
            shares_leaf[trees[-1].leaves(*probe_pairs)[0]] = True
        return cls(
            trees, l2_normalize(centroids.reshape(-1, sample.shape[1])), threshold
        )

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and their assigned leaf IDs, with leaves numbered in tree order."""
        assignments = [
            self._leaves_in(tree_idx, vectors) for tree_idx in range(len(self.trees))
        ]
        return tuple(map(np.concatenate, zip(*assignments)))

    def crowd_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's first centroid index within half the threshold angle, or -1.

        By the triangle inequality, every pair in a cluster meets the similarity threshold.
        """
        in_cluster = (
            vectors @ self.centres.T
            >= math.sqrt((1 + self.threshold) / 2) + _SAFETY_MARGIN
        )
        return np.column_stack([np.zeros(len(vectors), bool), in_cluster]).argmax(1) - 1

    def drop_met_earlier(
        self, leaf_id: int, left: np.ndarray, right: np.ndarray, pair_mask: np.ndarray
    ) -> None:
        """Deduplicate ``pair_mask`` in place by clearing pairs that share an earlier leaf."""
        for tree_idx in range((leaf_id >> _NODE_BITS) + 1):
            rows = np.flatnonzero(pair_mask.any(1))
            columns = np.flatnonzero(pair_mask.any(0))
            member_rows, leaf_ids = self._leaves_in(
                tree_idx, np.vstack([left[rows], right[columns]])
            )
            earlier_leaves, leaf_indices = np.unique(
                leaf_ids[leaf_ids < leaf_id], return_inverse=True
            )
            membership = np.zeros(
                (len(rows) + len(columns), len(earlier_leaves)), np.float32
            )
            membership[member_rows[leaf_ids < leaf_id], leaf_indices] = 1
            pair_mask[np.ix_(rows, columns)] &= (
                membership[: len(rows)] @ membership[len(rows) :].T == 0
            )

    def _leaves_in(
        self, tree_idx: int, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows, nodes = self.trees[tree_idx].leaves(vectors)
        return rows, tree_idx << _NODE_BITS | nodes


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero rows to unit length in double precision, without overflow or underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _find_first_similar(sample: np.ndarray, threshold: float) -> np.ndarray:
    blocks = np.array_split(sample, len(sample) // 256 + 1)
    return np.concatenate(
        [(b @ sample.T >= threshold - _SAFETY_MARGIN).argmax(1) for b in blocks]
    )


def _generate_pairs_at_cosine(
    cosine: float, vectors: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each vector with a random vector at the given cosine similarity."""
    if vectors.shape[1] == 1:
        return vectors, vectors
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(noise - (noise * vectors).sum(1, keepdims=True) * vectors)
    return vectors, cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal
