import zlib
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridtally.llm import queries
from gridtally.llm.sharding import (
    compute_move_quotas,
    partition_graph,
    shard_documents,
    write_shards,
)
from tests.llm.support import assert_preserves_rows_and_columns, documents
from tests.support import make_df, collect_sorted


def assert_shards_balanced_and_contiguous(rows, num_shards):
    sizes = Counter(row.shard for row in rows)
    assert (
        set(sizes) == set(range(num_shards))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in sizes for slot in range(sizes[shard])
    }


def test_colocates_identical_texts_in_sample_corpus(spark, sample_dir, sample_docs):
    rows = queries.shard_manifest(spark, sample_dir).collect()
    texts = dict(sample_docs)
    shards_by_content = defaultdict(set)
    assert_shards_balanced_and_contiguous(rows, 8)
    for row in rows:
        content = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32) == (len(content) + 1, zlib.crc32(content))
        assert (row.law, row.grown_shard) == ("rows", None)
        shards_by_content[content].add(row.shard)
    assert (
        sorted(row.doc_id for row in rows) == list(texts)
        and max(map(len, shards_by_content.values())) == 1
    )


def test_hot_key_fills_one_shard_and_overflows_to_others(spark):
    docs_df = documents(
        spark, [(doc_id, "hot" if doc_id % 2 else str(doc_id)) for doc_id in range(203)]
    )
    rows = shard_documents(docs_df, ["text"], 4).collect()
    assert_shards_balanced_and_contiguous(rows, 4)
    assert max(Counter(row.shard for row in rows if row.text == "hot").values()) >= 50


def test_swaps_colocate_cliques_when_all_shards_are_full(spark):
    edges = [
        pair
        for start in range(0, 120, 6)
        for pair in combinations(range(start, start + 6), 2)
    ]
    nodes_df = spark.range(120).toDF("node")
    rows = partition_graph(
        nodes_df, make_df(spark, "node bigint, neighbour bigint", edges), 3
    ).collect()
    shard_by_node = {row.node: row.shard for row in rows}
    assert_shards_balanced_and_contiguous(rows, 3)
    assert sum(shard_by_node[a] != shard_by_node[b] for a, b in edges) < 0.25 * len(
        edges
    )


def test_colocates_groups_in_full_shards_regardless_of_input_partitioning(spark):
    rows = [(i % 4000, f"text {i % 800}") for i in range(4003)]
    first, second = (
        shard_documents(documents(spark, rows, partitions=n), ["text"], 8).collect()
        for n in (1, 7)
    )
    assert_shards_balanced_and_contiguous(first, 8)
    assert (
        sorted(first) == sorted(second)
        and len({(row.text, row.shard) for row in first}) <= 800 + 7
    )


@pytest.mark.parametrize("seed", range(2))
def test_finds_minimum_bisection_of_two_loosely_connected_communities(spark, seed):
    rng = Random(seed)
    community = set(rng.sample(range(16), 8))
    edges = [
        (a, b)
        for a, b in combinations(range(16), 2)
        if rng.random() < (0.1, 0.75)[(a in community) == (b in community)]
    ]

    def count_cut_edges(partition):
        return sum((a in partition) != (b in partition) for a, b in edges)

    result_df = partition_graph(
        spark.range(16).toDF("node"),
        make_df(spark, "node bigint, neighbour bigint", edges),
        2,
    )
    assert count_cut_edges(
        {node for node, shard, _ in result_df.collect() if shard}
    ) == min(map(count_cut_edges, combinations(range(16), 8)))


def test_cyclic_move_requests_are_granted_without_free_capacity():
    assert compute_move_quotas(
        {(0, 1): 5, (1, 2): 3, (2, 0): 4, (2, 3): 9}, [0] * 4
    ) == (
        {(0, 1): 3, (1, 2): 3, (2, 0): 3},
        [0] * 4,
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.permutations(range(4)).map(lambda order: tuple(order[:2])), st.integers(1, 9)
    ),
    st.lists(st.integers(0, 5), min_size=4, max_size=4),
)
def test_quotas_never_exceed_shard_capacity(demand, free_capacity):
    quotas, remaining = compute_move_quotas(demand, free_capacity)
    assert min(remaining) >= 0 and all(
        0 < quota <= demand[move] for move, quota in quotas.items()
    )
    for shard in range(4):
        assert remaining[shard] - free_capacity[shard] == sum(
            n * ((a == shard) - (b == shard)) for (a, b), n in quotas.items()
        )


def test_shards_and_writes_every_edge_case_row(spark, tmp_path, odd_docs, no_docs):
    sharded_df = shard_documents(odd_docs, ["text"], 2)
    assert_shards_balanced_and_contiguous(sharded_df.collect(), 2)
    assert_preserves_rows_and_columns(sharded_df, {"shard", "slot"})
    write_shards(sharded_df, f"{tmp_path}/shards")
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/shards"), "shard", "slot"
    ) == collect_sorted(sharded_df, "shard", "slot")
    assert shard_documents(no_docs, ["text"], 2).isEmpty()
