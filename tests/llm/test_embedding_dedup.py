import math

import numpy as np
import pyarrow as pa
import pytest

from gridtally.llm import queries
from gridtally.llm.embedding_dedup import (
    drop_near_duplicate_vectors,
    find_near_duplicate_vectors,
)
from gridtally.llm.spherical import CosineSearch, find_component_roots
from gridtally.llm.tables import read_table
from tests.llm.support import embeddings
from tests.support import collect_sorted


def brute_force_dedup(rows):
    """Return (vec_id, n_links, component_id, kept) rows computed from all-pairs cosine similarity."""
    ids, vectors, labels = map(np.array, zip(*sorted(rows, key=lambda row: row[0])))
    unit_vectors = vectors.astype(np.float32).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & np.equal.outer(labels, labels)
    component = np.full(len(ids), -1)
    for start in range(len(ids)):
        frontier = [start] if component[start] < 0 else []
        while len(frontier):
            component[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (component < 0))
    columns = ids, adjacency.sum(axis=1) - 1, ids[component], ids[component] == ids
    return list(zip(*(column.tolist() for column in columns)))


def rotate_vectors(vectors, cosine, rng):
    """Normalize each vector and rotate it in a random direction to the given cosine similarity with the original."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * np.vecdot(orthogonal, unit_vectors)[:, None]
    return cosine * unit_vectors + np.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def make_embedding_rows(vectors, labels, rng):
    return list(
        zip(
            rng.permutation(len(vectors)).tolist(), np.asarray(vectors).tolist(), labels
        )
    )


def test_query_finds_near_duplicates_injected_into_sample_embeddings(
    spark, sample_dir, tmp_path
):
    rng = np.random.default_rng(0)
    _, vectors, labels = map(
        np.array, zip(*read_table(spark, sample_dir, "embeddings").collect())
    )
    near_duplicates = [
        rotate_vectors(vectors[:60], cosine, rng)
        for cosine in (1, 0.99, 0.9801, 0.9799)
    ]
    labels = np.r_[labels, labels[:60] + 1, np.tile(labels[:60], 3)]
    rows = make_embedding_rows(
        np.vstack([vectors, *near_duplicates]), labels.tolist(), rng
    )
    embeddings(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    actual = collect_sorted(queries.near_duplicate_embeddings(spark, str(tmp_path)))
    assert (
        actual == brute_force_dedup(rows)
        and sum(not kept for *_, kept in actual) >= 120
    )


def test_dense_clusters_chains_and_duplicates_match_brute_force_across_levels_and_blocks(
    spark,
):
    rng = np.random.default_rng(1)
    centres = np.repeat(rng.normal(size=(3, 6)), 150, axis=0)
    angles = np.arange(25) * 0.19
    dense_clusters = rotate_vectors(
        centres, rng.uniform(np.repeat([1, 0.99, 0.96], 150), 1)[:, None], rng
    )
    chain = np.c_[np.cos(angles), np.sin(angles), np.zeros((25, 4))]
    vectors = np.vstack(
        [rng.normal(size=(900, 6)), dense_clusters, chain]
    ) * rng.uniform(0.1, 9, (1375, 1))
    rows = make_embedding_rows(vectors, [7] * 100 + [8] * 1275, rng)
    search = CosineSearch(
        cell_size=40, max_children=6, sample_size=256, deviations=math.inf
    )
    assert collect_sorted(
        find_near_duplicate_vectors(embeddings(spark, rows), "label", search)
    ) == brute_force_dedup(rows)


def test_default_search_has_high_recall_just_above_threshold(spark):
    rng = np.random.default_rng(2)
    originals = rng.normal(size=(3000, 64))
    rows = make_embedding_rows(
        np.vstack([originals, rotate_vectors(originals, 0.98001, rng)]), [0] * 6000, rng
    )
    actual, expected = map(
        np.array,
        (
            collect_sorted(find_near_duplicate_vectors(embeddings(spark, rows))),
            brute_force_dedup(rows),
        ),
    )
    assert expected[:, 1].sum() == 6000 and (actual[:, 1] <= expected[:, 1]).all()
    assert actual[:, 1].sum() / 6000 >= 0.999


def test_counts_100k_near_duplicates_without_pairwise_comparison(spark):
    embedding_expr = "transform(sequence(1, 8), i -> float(if(id % 50 = 7, hash(id, i), i + id * 1e-7)))"
    embeddings_df = spark.range(102_000).selectExpr(
        "id AS vec_id", f"{embedding_expr} AS embedding"
    )
    search = CosineSearch(min_cosine=0.9999)
    counts_df = (
        find_near_duplicate_vectors(embeddings_df, search=search)
        .groupBy("n_links", "kept")
        .count()
    )
    assert collect_sorted(counts_df) == [
        (0, True, 2040),
        (99_959, False, 99_959),
        (99_959, True, 1),
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [3.0, 4.0], 1),
        (20, [3.0, 4.0], 1),
        (21, [3e300, 4e300], 1),
        (22, [3e-300, 4e-300], 1),
    ]
    rows += [
        (23, [3.0, 4.0], 2),
        (24, [3.0, 4.0], None),
        (25, [3.0, 4.0], None),
        (26, [3.0, 4.0, 0.0], 1),
    ]
    rows += [(27, [1.0] * 50_000, 1), (28, [2.0] * 50_000, 1), (None, [3.0, 4.0], 1)]
    embeddings_df = embeddings(spark, rows, component=pa.float64())
    assert collect_sorted(find_near_duplicate_vectors(embeddings_df, "label")) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        *((vec_id, 2, 20, vec_id == 20) for vec_id in (20, 20, 21, 22)),
        *((vec_id, 0, vec_id, True) for vec_id in range(23, 27)),
        (27, 1, 27, True),
        (28, 1, 27, False),
        (None, 0, None, True),
    ]
    assert find_near_duplicate_vectors(embeddings_df.limit(0), "label").isEmpty()


def test_cosine_threshold_is_inclusive_and_smallest_id_is_kept(spark):
    embeddings_df = embeddings(
        spark, [(2, [3.0, 4.0], 1), (1, [1.0, 0.0], 2), (3, [-1.0, 0.0], 1)]
    )
    deduplicated_df = drop_near_duplicate_vectors(
        embeddings_df, search=CosineSearch(min_cosine=0.6)
    )
    assert collect_sorted(deduplicated_df) == collect_sorted(
        embeddings_df.filter("vec_id != 2")
    )
    with pytest.raises(ValueError, match="min_cosine"):
        CosineSearch(min_cosine=0)


def test_component_root_of_shuffled_path_is_smallest_node():
    path = np.random.default_rng(3).permutation(np.arange(1, 500))
    assert find_component_roots(501, path[:-1], path[1:]).tolist() == [
        0,
        *[1] * 499,
        500,
    ]
