"""Per-task operations on a cell's vectors: fit centroids, assign vectors to them, and compare two blocks."""

import math
from dataclasses import dataclass

import numpy as np

_K_MEANS_STEPS = 6
# A split is rejected if any child gets more than this fraction of the vectors that still need comparing.
_MAX_CHILD_SHARE = 0.9
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class CosineSearch:
    """Similarity search that links two vectors when their cosine similarity is at least `min_cosine`.

    Each cell is split into at most `max_children` cells, using centroids fitted on about `sample_size` of its
    vectors, until at most `cell_size` are left to compare. Vectors near a boundary are replicated to the cells on
    both sides. A linked pair is missed only if its offset across a boundary exceeds `deviations` times the typical
    offset along a random direction. With `math.inf` no pair is missed, at the cost of more replication.
    """

    min_cosine: float = 0.98
    cell_size: int = 1024
    max_children: int = 256
    sample_size: int = 8192
    deviations: float = 4.0

    def __post_init__(self):
        if (
            not 0 < self.min_cosine <= 1
            or self.cell_size < 1
            or self.max_children < 2
            or self.sample_size < 256
        ):
            raise ValueError(
                "need 0 < min_cosine <= 1, cell_size >= 1, max_children >= 2 and sample_size >= 256"
            )

    def centroids(
        self, sample: np.ndarray, in_core: np.ndarray, n_non_core: int
    ) -> np.ndarray | None:
        """Fit spherical k-means for a cell with `n_non_core` non-core vectors; None if splitting saves no work."""
        unit_vectors = _l2_normalize(sample)
        centroids = unit_vectors[
            : min(max(math.ceil(4 * n_non_core / self.cell_size), 4), self.max_children)
        ]
        for _ in range(_K_MEANS_STEPS):
            sums = np.zeros_like(centroids)
            np.add.at(sums, (unit_vectors @ centroids.T).argmax(axis=1), unit_vectors)
            centroids = _l2_normalize(sums[sums.any(axis=1)])
            # Deduplicate centroids: several in one cluster of near-duplicates would each receive the whole cluster.
            centroids = centroids[
                ~np.triu(
                    centroids @ centroids.T >= self.min_cosine - _FLOAT_TOLERANCE, 1
                ).any(axis=0)
            ]
        membership, in_child_core = self.assign(sample[~in_core], centroids)
        shares = (membership & ~in_child_core).sum(axis=0) / max(len(membership), 1)
        return (
            centroids
            if shares.max(initial=0) <= _MAX_CHILD_SHARE
            and shares @ shares < 1
            and membership.any()
            else None
        )

    def assign(
        self, vectors: np.ndarray, centroids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks of the cells each vector is assigned to and the cells whose core it is in.

        A core lies within half the threshold angle of its centroid, so all of its vectors are linked to each other.
        """
        cosines = _l2_normalize(vectors) @ centroids.T
        if not cosines.size:
            return cosines > 0, cosines > 0
        centroid_distances = np.sqrt((2 - 2 * centroids @ centroids.T).clip(min=0))[
            cosines.argmax(axis=1)
        ]
        # If two linked vectors straddle a boundary, one of them is within half their distance of that boundary.
        margin = (
            math.sqrt(2 - 2 * self.min_cosine)
            / 2
            * min(1, self.deviations / math.sqrt(vectors.shape[1]))
        )
        membership = (
            cosines.max(axis=1, keepdims=True) - cosines
            <= margin * centroid_distances + _FLOAT_TOLERANCE
        )
        return (
            membership,
            cosines >= math.sqrt((1 + self.min_cosine) / 2) + _FLOAT_TOLERANCE,
        )

    def linked(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean matrix of the linked pairs between two blocks, computed in double precision."""
        left, right = _rescale(left), _rescale(right)
        sq_norm_products = np.multiply.outer(
            np.vecdot(left, left), np.vecdot(right, right)
        )
        return (
            left @ right.T / np.sqrt(sq_norm_products, out=sq_norm_products)
            >= self.min_cosine
        )


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest node id in each node's connected component, given edges between `src` and `dst`."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is lossless, so that squaring neither overflows nor underflows."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
