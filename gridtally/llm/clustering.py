"""Exact k-means on integer vectors, using a PCA rotation to prune most candidate centroids.

Each vector is stored with a sketch: its leading principal components and the norm of the residual. The squared
distance between two sketches (the projected distance plus the squared difference of the residual norms) is a lower
bound on the true one. Exact distances are computed only for unpruned centroids, in integer arithmetic, so results
don't depend on the machine or partitioning. Tasks emit only partial sums, and the driver holds only the centroids.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, posexplode, sha2, size

from gridtally.llm.ragged import (
    as_matrix,
    to_list_array,
    pack_binary_array,
    unpack_binary_array,
)
from gridtally.llm.workers import Batches, map_batches
from gridtally.sources.scratch import materialize

# Below this squared norm, every squared distance fits into 64 bits.
_MAX_SQUARED_NORM = 2.0**60
# Conservative margin for float32 rounding error in a bound, relative to the sketches' squared norms.
_SKETCH_ERROR = 1e-5
_MAX_BOUNDS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class Rotation:
    """A PCA projection, defined by the data `mean` and the leading principal `axes` as orthonormal columns."""

    mean: np.ndarray
    axes: np.ndarray

    @classmethod
    def from_moments(cls, moments: np.ndarray, leading: int) -> "Rotation":
        """Fit the rotation from the summed outer products of all points, each augmented with a trailing 1."""
        normalized = moments / max(moments[-1, -1], 1)
        mean = normalized[-1, :-1]
        return cls(
            mean,
            np.linalg.eigh(normalized[:-1, :-1] - np.outer(mean, mean))[1][:, ::-1][
                :, :leading
            ].copy(),
        )

    def sketch(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leading principal components, followed by the norm of its residual."""
        centred = points - self.mean
        projected = centred @ self.axes
        return np.c_[
            projected, np.linalg.norm(centred - projected @ self.axes.T, axis=1)
        ].astype(np.float32)


class ClusteringResult(NamedTuple):
    """The final integer `centroids` by cluster id, and each vector's `vec_id`, `cluster` and squared `distance`."""

    centroids: np.ndarray
    assignments: DataFrame


def cluster_vectors(
    df: DataFrame,
    dimensions: int,
    clusters: int,
    rounds: int,
    scale: float = 64,
    seed: int = 1,
    leading: int = 16,
) -> ClusteringResult:
    """Run k-means on rows of `vec_id` and `embedding`, quantizing each component x to floor(`scale` * x).

    Centroids are initialized to the vectors with the smallest SHA-256 of `<seed>:<vec_id>`. Each of the `rounds`
    assigns all vectors and updates each centroid to the floor of its cluster's mean; empty clusters keep their
    centroid. A final assignment pass follows. `leading` is the number of principal components, which affects
    performance but not results.

    Ties go to the lowest cluster id. Vectors are dropped if they are null, have a length other than `dimensions`,
    contain a null or non-finite component, or have a quantized norm of 2^30 or more (their distances would overflow
    a long). Duplicate rows are all counted, and rows with a null id are picked last during initialization. With
    fewer vectors than `clusters` there is one centroid per vector, so empty input gives none. Other columns are ignored.
    """
    if dimensions < 1 or clusters < 1 or rounds < 0 or leading < 0:
        raise ValueError(
            "need dimensions >= 1, clusters >= 1, rounds >= 0 and leading >= 0"
        )
    vectors_df = df.select(col("vec_id").cast("long"), "embedding").filter(
        size("embedding") == dimensions
    )
    rotation = Rotation.from_moments(
        _compute_moments(vectors_df, dimensions, scale), leading
    )
    sketch_fn = partial(_sketch_batches, scale=scale, rotation=rotation)
    sketched_df = materialize(
        map_batches(vectors_df, sketch_fn, "vec_id long, point binary, sketch binary"),
        "sketched-vectors",
    )

    sample_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    initial_rows = (
        sketched_df.orderBy(sample_key.asc_nulls_last(), "point")
        .select("point")
        .take(clusters)
    )
    centroids = (
        np.frombuffer(b"".join(row.point for row in initial_rows), np.int32)
        .reshape(-1, dimensions)
        .astype(np.int64)
    )
    for _ in range(rounds):
        centroids = _update_centroids(sketched_df, centroids, rotation)
    assign_fn = partial(
        _build_assignment_batches, centroids=centroids, rotation=rotation
    )
    return ClusteringResult(
        centroids,
        map_batches(sketched_df, assign_fn, "vec_id long, cluster int, distance long"),
    )


def compute_lower_bounds(
    sketches: np.ndarray, centroid_sketches: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the squared distance for each (point, centroid) pair."""
    points = sketches.astype(float)
    centroids = centroid_sketches.astype(float)
    squared_norm_sums = np.add.outer(
        np.vecdot(points, points), np.vecdot(centroids, centroids)
    )
    return (1 - _SKETCH_ERROR) * squared_norm_sums - 2 * points @ centroids.T - 0.5


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, lower_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid and squared distance, pruning candidates with `lower_bounds`."""

    def squared_norm(differences: np.ndarray) -> np.ndarray:
        return np.vecdot(differences, differences)

    initial_guess = lower_bounds.argmin(axis=1)
    nearest = initial_guess.copy()
    min_distances = squared_norm(points - centroids[initial_guess])
    for cluster_id, centroid in enumerate(centroids):
        candidates = np.flatnonzero(
            (lower_bounds[:, cluster_id] <= min_distances)
            & (initial_guess != cluster_id)
        )
        distances = squared_norm(points[candidates] - centroid)
        is_better = (distances < min_distances[candidates]) | (
            distances == min_distances[candidates]
        ) & (cluster_id < nearest[candidates])
        nearest[candidates[is_better]], min_distances[candidates[is_better]] = (
            cluster_id,
            distances[is_better],
        )
    return nearest, min_distances


def _quantize_vectors(
    batches: Batches, scale: float
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield the ids and quantized components of valid vectors."""
    for batch in batches:
        with np.errstate(over="ignore", invalid="ignore"):
            points = np.floor(scale * as_matrix(batch["embedding"]))
            is_valid = np.vecdot(points, points) < _MAX_SQUARED_NORM
        if is_valid.any():
            yield batch["vec_id"].filter(is_valid), points[is_valid].astype(np.int32)


def _compute_moments(
    vectors_df: DataFrame, dimensions: int, scale: float
) -> np.ndarray:
    shape = (dimensions + 1,) * 2

    def sum_partition(batches: Batches) -> Batches:
        total = np.zeros(shape)
        for _, points in _quantize_vectors(batches, scale):
            augmented = np.c_[points, np.ones(len(points))]
            total += augmented.T @ augmented
        yield pa.record_batch({"place": np.arange(total.size), "moment": total.ravel()})

    totals = (
        map_batches(vectors_df, sum_partition, "place long, moment double")
        .groupBy("place")
        .sum("moment")
        .toArrow()
    )
    moments = np.zeros(shape)
    moments.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return moments


def _sketch_batches(batches: Batches, scale: float, rotation: Rotation) -> Batches:
    def pack_rows(matrix: np.ndarray) -> pa.Array:
        return pack_binary_array(
            np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
        )

    for ids, points in _quantize_vectors(batches, scale):
        yield pa.record_batch(
            {
                "vec_id": ids,
                "point": pack_rows(points),
                "sketch": pack_rows(rotation.sketch(points)),
            }
        )


def _assign_clusters(
    batches: Batches, centroids: np.ndarray, rotation: Rotation
) -> Iterator[tuple]:
    """Yield ids, points, cluster ids and distances, in chunks that cap the size of the lower-bound matrix."""
    centroid_sketches = rotation.sketch(centroids)
    chunk_size = _MAX_BOUNDS_PER_BATCH // (len(centroids) + 1) + 1
    for chunk in (
        batch[start : start + chunk_size]
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        points = (
            unpack_binary_array(chunk["point"], np.int32)[1]
            .reshape(len(chunk), -1)
            .astype(np.int64)
        )
        lower_bounds = compute_lower_bounds(
            unpack_binary_array(chunk["sketch"], np.float32)[1].reshape(len(chunk), -1),
            centroid_sketches,
        )
        yield chunk["vec_id"], points, *find_nearest_centroids(
            points, centroids, lower_bounds
        )


def _build_assignment_batches(
    batches: Batches, centroids: np.ndarray, rotation: Rotation
) -> Batches:
    for ids, _, cluster_ids, distances in _assign_clusters(
        batches, centroids, rotation
    ):
        yield pa.record_batch(
            {
                "vec_id": ids,
                "cluster": cluster_ids.astype(np.int32),
                "distance": distances,
            }
        )


def _update_centroids(
    sketched_df: DataFrame, centroids: np.ndarray, rotation: Rotation
) -> np.ndarray:
    """Return the centroids after one iteration. Partial sums are aggregated as decimals to avoid overflow."""

    def sum_partition(batches: Batches) -> Batches:
        sums = np.zeros_like(centroids)
        sizes = np.zeros(len(centroids), np.int64)
        for _, points, cluster_ids, _ in _assign_clusters(batches, centroids, rotation):
            np.add.at(sums, cluster_ids, points)
            sizes += np.bincount(cluster_ids, minlength=len(sizes))
        non_empty = np.flatnonzero(sizes)
        sum_lists = to_list_array(
            np.arange(len(non_empty) + 1) * sums.shape[1], sums[non_empty].ravel()
        )
        yield pa.record_batch(
            {"cluster": non_empty, "size": sizes[non_empty], "sums": sum_lists}
        )

    partial_sums_df = map_batches(
        sketched_df, sum_partition, "cluster long, size long, sums array<long>"
    )
    components_df = partial_sums_df.select(
        "cluster", "size", posexplode("sums").alias("place", "total")
    )
    totals_df = components_df.groupBy("cluster", "place").agg(
        F.sum(col("total").cast("decimal(27,0)")).alias("total"),
        F.sum("size").alias("size"),
    )
    means_table = totals_df.selectExpr(
        "cluster", "place", "(total - pmod(total, size)) DIV size"
    ).toArrow()
    cluster_ids, dim_indices, means = (
        column.to_numpy() for column in means_table.columns
    )
    new_centroids = centroids.copy()
    new_centroids[cluster_ids, dim_indices] = means
    return new_centroids
