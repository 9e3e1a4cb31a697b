import hashlib
import math

import numpy as np
import pytest

from gridtally.llm import queries
from gridtally.llm.clustering import (
    Rotation,
    cluster_vectors,
    compute_lower_bounds,
    find_nearest_centroids,
)
from gridtally.llm.tables import read_table
from tests.llm.brute_force import sha256
from tests.llm.support import embeddings
from tests.support import collect_sorted


def brute_force_kmeans(rows, num_clusters, num_iterations):
    """Run exhaustive k-means with Python integers and return the centroids and (vec_id, cluster, distance) rows."""
    points = [
        (vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector, *_ in rows
    ]
    shuffled = sorted(
        points, key=lambda point: hashlib.sha256(f"1:{point[0]}".encode()).hexdigest()
    )
    centroids = [point for _, point in shuffled[:num_clusters]]

    def find_nearest(point):
        return min(
            (sum((x - y) ** 2 for x, y in zip(point, centroid)), i)
            for i, centroid in enumerate(centroids)
        )

    for _ in range(num_iterations):
        clusters = [[] for _ in centroids]
        for _, point in points:
            clusters[find_nearest(point)[1]].append(point)
        centroids = [
            [sum(coords) // len(members) for coords in zip(*members)] or old
            for members, old in zip(clusters, centroids)
        ]
    return centroids, sorted(
        (vec_id, *reversed(find_nearest(point))) for vec_id, point in points
    )


def test_sample_embeddings_match_brute_force(spark, sample_dir):
    centroids, assignments = brute_force_kmeans(
        read_table(spark, sample_dir, "embeddings").collect(), 16, 3
    )
    inertias = [
        sum(distance for _, cluster, distance in assignments if cluster == i)
        for i in range(16)
    ]
    result_df = queries.embedding_clusters(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    assert collect_sorted(result_df) == [
        (*row, inertias[row[1]], sum(inertias), sha256(map(str, centroids[row[1]])))
        for row in assignments
    ]


@pytest.mark.parametrize(("leading", "offset"), [(0, 0), (2, 131_072), (9, -3)])
def test_ties_duplicates_and_empty_clusters_match_brute_force_for_any_rotation(
    spark, leading, offset
):
    grid = np.random.default_rng(0).integers(-1, 2, (300, 3)) / 64 + offset
    rows = [(vec_id, vector, None) for vec_id, vector in enumerate(grid.tolist(), -100)]
    rows += rows[:10]
    centroids, assignments_df = cluster_vectors(
        embeddings(spark, rows), 3, clusters=12, rounds=2, leading=leading
    )
    assert (centroids.tolist(), collect_sorted(assignments_df)) == brute_force_kmeans(
        rows, 12, 2
    )
    assert assignments_df.select("cluster").distinct().count() < 12


@pytest.mark.parametrize("size", [1, 1000, 2**20])
def test_lower_bounds_hold_at_any_scale_and_prune_most_centroids_for_low_rank_data(
    size,
):
    rng = np.random.default_rng(1)
    low_rank_means = 5 * rng.normal(size=(2000, 6)) @ rng.normal(size=(6, 64))
    points = (size * rng.normal(low_rank_means)).astype(int)
    centroids = points[:50]
    augmented = np.c_[points, np.ones(2000)]
    rotation = Rotation.from_moments(augmented.T @ augmented, 8)
    bounds = compute_lower_bounds(rotation.sketch(points), rotation.sketch(centroids))
    distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert (bounds <= distances).all() and (
        bounds <= distances.min(axis=1, keepdims=True)
    ).mean() < 0.05
    assert np.array_equal(
        find_nearest_centroids(points, centroids, bounds),
        [distances.argmin(axis=1), distances.min(axis=1)],
    )


def test_drops_invalid_vectors_and_caps_centroids_at_vector_count(spark, tmp_path):
    def zero_pad(*components):
        return [*components, *[0.0] * (64 - len(components))]

    invalid_vectors = [
        None,
        [],
        [1.0] * 63,
        [1.0] * 50_000,
        *map(zero_pad, (None, math.nan, -math.inf, 3e38)),
    ]
    invalid_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)
    ]
    for name, valid_rows in ("none", []), (
        "two",
        [(20, zero_pad(), None), (None, zero_pad(-0.001), None)],
    ):
        embeddings(spark, invalid_rows + valid_rows).write.parquet(
            f"{tmp_path}/{name}/embeddings.parquet"
        )
    assert collect_sorted(queries.embedding_clusters(spark, f"{tmp_path}/two")) == [
        (20, 0, 0, 0, 0, sha256(["0"] * 64)),
        (None, 1, 0, 0, 0, sha256(["-1", *["0"] * 63])),
    ]
    assert queries.embedding_clusters(spark, f"{tmp_path}/none").collect() == []
    assert (
        cluster_vectors(
            embeddings(spark, invalid_rows).limit(0), 64, 16, 1
        ).assignments.collect()
        == []
    )
