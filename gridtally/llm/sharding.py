"""Sharding by balanced label propagation: co-locate linked documents while keeping shard sizes equal.

Linked documents are first spread evenly, grouped by their lowest neighbour so that groups start out together. In
each iteration they request the shard holding most of their neighbours, and quotas admit the highest-gain moves that
overfill no shard. Unlinked documents cannot affect the edge cut, so they are assigned last to the remaining capacity.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate, count, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from gridtally.llm.frames import unique_column_name
from gridtally.sources.scratch import materialize, materialize_step

_MIN_BUCKETS = 256
_ROWS_PER_BUCKET = 100_000
# A node can only move every other iteration, so this gives each node two more chances to move.
_EARLY_STOPPING_PATIENCE = 4

Move = tuple[int, int]


def shard_documents(
    docs: DataFrame, link_on: Sequence[Column | str], num_shards: int
) -> DataFrame:
    """Add a zero-based `shard` and a `slot` (contiguous from 0 per shard). Shard row counts differ by at most one.

    Documents that match on any `link_on` expression, such as a text digest or a host, are linked in a star
    topology, so a group of n needs only n - 1 edges. A group too large for its shard is split. Null keys create
    no links; empty and long keys get no special treatment. Every row gets its own slot, including duplicates and
    rows without an id. Other columns pass through; empty input gives empty output. Ties are broken by a hash of
    the whole row, so assignments do not depend on how the input is partitioned.
    """
    row_id_col = unique_column_name(docs, "row")
    rows = materialize(
        docs.drop("shard", "slot").withColumn(
            row_id_col, monotonically_increasing_id()
        ),
        "shard-rows",
    )

    def assign_shards() -> DataFrame:
        keys = [when(isnotnull(key), xxhash64(key)) for key in link_on]
        content_hash = xxhash64(to_json(struct("*").dropFields(row_id_col)))
        hashed_rows = rows.select(row_id_col, content_hash, array(*keys)).toDF(
            "row", "content", "keys"
        )
        # Duplicate rows are interchangeable, so it doesn't matter that their numbering depends on the partitioning.
        numbered_rows = _with_running_offset(
            hashed_rows, ["content"], "row", _get_num_buckets(rows.count())
        )
        node_id = expr("CAST(content AS DECIMAL(19)) * 1000000000000000BD + number")
        nodes = materialize(
            numbered_rows.select("row", "keys", node_id.alias("node")), "shard-nodes"
        )
        star_edges = [
            _build_star_links(nodes.select("node", col("keys")[i].alias("key")))
            for i in range(len(keys))
        ]
        edges = reduce(
            DataFrame.union,
            star_edges,
            nodes.selectExpr("node", "node AS neighbour").limit(0),
        )
        assignments = partition_graph(nodes.select("node"), edges, num_shards)
        return nodes.join(assignments, "node").select(
            col("row").alias(row_id_col), "shard", "slot"
        )

    return rows.join(
        materialize_step(docs.sparkSession, "shard-places", assign_shards), row_id_col
    ).drop(row_id_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory per shard, with files sorted by slot and covering disjoint slot ranges."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def partition_graph(nodes: DataFrame, edges: DataFrame, num_shards: int) -> DataFrame:
    """Return `node`, `shard` and `slot` for unique numeric nodes, given undirected (`node`, `neighbour`) edges.

    Iterates until no requested move is feasible or the edge cut stops improving, and keeps the smallest cut found.
    """
    if num_shards < 1:
        raise ValueError("need at least one shard")

    def assign_shards() -> DataFrame:
        shard_sizes = _split_evenly(nodes.count(), num_shards)
        num_buckets = _get_num_buckets(sum(shard_sizes))
        symmetric_edges = edges.select("node", "neighbour").union(
            edges.select("neighbour", "node")
        )
        arcs = materialize(symmetric_edges.filter("node != neighbour"), "shard-arcs")
        linked_nodes = materialize(
            arcs.groupBy("node").agg(least("node", F.min("neighbour")).alias("pacer")),
            "linked",
        )
        initial_sizes = _split_evenly(linked_nodes.count(), num_shards)
        state = materialize(
            _assign_initial_shards(linked_nodes, initial_sizes, num_buckets),
            "shard-state",
        )
        state, free_slots = _propagate_labels(
            arcs,
            state,
            [size - used for size, used in zip(shard_sizes, initial_sizes)],
            num_buckets,
        )
        all_nodes = nodes.join(state.drop("pacer"), "node", "left").fillna(
            {"shard": -1}
        )
        return _fill_free_slots(
            _with_running_offset(all_nodes, ["shard"], "node", num_buckets),
            shard_sizes,
            free_slots,
        )

    return materialize_step(nodes.sparkSession, "shards", assign_shards)


def compute_move_quotas(
    demand: Mapping[Move, int], free_slots: Sequence[int]
) -> tuple[dict[Move, int], list[int]]:
    """Return the quota for each (source, target) move and the remaining free slots per shard.

    Moves that form a cycle, such as a swap between two shards, need no free capacity. All other moves do.
    """
    pending, free_slots = Counter(demand), list(free_slots)
    for max_length in (2, len(free_slots)):
        for move in sorted(demand):
            while pending[move] and (
                cycle := _find_shortest_cycle(
                    pending, move, len(free_slots), max_length
                )
            ):
                pending.subtract(
                    dict.fromkeys(cycle, min(pending[step] for step in cycle))
                )
    while feasible_moves := [move for move in sorted(+pending) if free_slots[move[1]]]:
        for source, target in feasible_moves:
            n_admitted = min(pending[source, target], free_slots[target])
            pending[source, target] -= n_admitted
            free_slots[target] -= n_admitted
            free_slots[source] += n_admitted
    return dict(Counter(demand) - pending), free_slots


def _find_shortest_cycle(
    pending: Counter, move: Move, num_shards: int, max_length: int
) -> list[Move]:
    """Return the shortest cycle of at most `max_length` pending moves starting with `move`, or an empty list."""
    paths, unvisited = [list(move)], set(range(num_shards)) - set(move)
    for path in paths:
        if pending[path[-1], path[0]]:
            return list(pairwise([*path, path[0]]))
        next_shards = (
            sorted(shard for shard in unvisited if pending[path[-1], shard])
            if len(path) < max_length
            else []
        )
        paths += [[*path, shard] for shard in next_shards]
        unvisited -= set(next_shards)
    return []


def _split_evenly(total: int, num_shards: int) -> list[int]:
    return [
        total // num_shards + (shard < total % num_shards)
        for shard in range(num_shards)
    ]


def _get_num_buckets(num_rows: int) -> int:
    return max(_MIN_BUCKETS, num_rows // _ROWS_PER_BUCKET)


def _build_star_links(node_keys: DataFrame) -> DataFrame:
    groups = (
        node_keys.dropna()
        .groupBy("key")
        .agg(F.min("node").alias("neighbour"), F.count("*").alias("members"))
    )
    # Materialize first, because Spark only splits a skewed key when both join inputs are plain relations.
    hubs = materialize(groups.filter("members > 1"), "shard-hubs")
    return node_keys.join(hubs, "key").select("node", "neighbour")


def _assign_initial_shards(
    linked_nodes: DataFrame, shard_sizes: list[int], num_buckets: int
) -> DataFrame:
    """Order the linked nodes so that each `pacer` group is contiguous, then assign a range to each `shard`."""
    group_sizes = linked_nodes.groupBy("pacer").agg(F.count("*").alias("members"))
    group_offsets = _with_running_offset(
        group_sizes, [], "pacer", num_buckets, weight="members"
    ).selectExpr("pacer", "number AS ahead")
    ranked = _with_running_offset(linked_nodes, ["pacer"], "node", num_buckets).join(
        materialize(group_offsets, "shard-groups"), "pacer"
    )
    return ranked.select(
        "node",
        "pacer",
        _range_index(col("ahead") + col("number"), shard_sizes).alias("shard"),
    )


def _propagate_labels(
    arcs: DataFrame, state: DataFrame, free_slots: list[int], num_buckets: int
) -> tuple[DataFrame, list[int]]:
    """Run label propagation and return the state with the smallest edge cut, along with its free slots per shard."""
    best_result = (state, free_slots)
    best_cut = math.inf
    best_iteration = 0
    for iteration in count():
        boundary_nodes, has_gain = (
            materialize(_find_boundary_nodes(arcs, state, iteration), "shard-wishes"),
            col("gain") > 0,
        )
        agg_exprs = (
            F.sum("cut"),
            count_if(has_gain),
            count_if(has_gain & col("may_move")),
        )
        move_stats = {
            tuple(row[:2]): row[2:]
            for row in boundary_nodes.groupBy("shard", "target")
            .agg(*agg_exprs)
            .collect()
        }
        cuts, requested, eligible = (
            +Counter({move: stats[i] for move, stats in move_stats.items()})
            for i in range(3)
        )
        if cuts.total() < best_cut:
            best_result = (state, free_slots)
            best_cut = cuts.total()
            best_iteration = iteration
        if (
            iteration - best_iteration >= _EARLY_STOPPING_PATIENCE
            or not compute_move_quotas(requested, free_slots)[0]
        ):
            return best_result
        quotas, free_slots = compute_move_quotas(eligible, free_slots)
        if quotas:
            moves = boundary_nodes.filter(has_gain & col("may_move"))
            moves = (
                moves
                if quotas == dict(eligible)
                else _apply_move_quotas(moves, quotas, num_buckets)
            )
            with_targets = state.join(moves.select("node", "target"), "node", "left")
            state = materialize(
                with_targets.withColumn("shard", coalesce("target", "shard")).drop(
                    "target"
                ),
                "shard-state",
            )


def _find_boundary_nodes(
    arcs: DataFrame, state: DataFrame, iteration: int
) -> DataFrame:
    """Return nodes with `cut` edges, the `target` shard with most of their neighbours, and the `gain` of moving.

    Two neighbours moving at once would only swap shards. So a node moves every other iteration, alternating with
    its `pacer` (its lowest neighbour). Which one moves first is re-randomized every two iterations.
    """
    neighbour_shards = state.select(
        col("node").alias("neighbour"), col("shard").alias("target")
    )
    votes = (
        arcs.join(neighbour_shards, "neighbour")
        .groupBy("node", "target")
        .count()
        .join(state, "node")
    )
    internal_degree = F.sum(
        when(col("target") == col("shard"), col("count")).otherwise(0)
    )
    node_stats = votes.groupBy("node", "pacer", "shard").agg(
        max_by(
            "target", struct("count", xxhash64("pacer", "target", lit(iteration)))
        ).alias("target"),
        (F.max("count") - internal_degree).alias("gain"),
        (F.sum("count") - internal_degree).alias("cut"),
    )
    is_pacer_turn = (
        pmod(xxhash64("pacer", lit(iteration // 2)), lit(2)) == iteration % 2
    )
    return node_stats.filter("cut > 0").withColumn(
        "may_move", is_pacer_turn == (col("pacer") == col("node"))
    )


def _apply_move_quotas(
    moves: DataFrame, quotas: Mapping[Move, int], num_buckets: int
) -> DataFrame:
    quota_rows = [(*move, quota) for move, quota in quotas.items()]
    quotas_df = moves.sparkSession.createDataFrame(
        quota_rows, "shard int, target int, quota long"
    )
    ranked = _with_running_offset(
        moves.withColumn("loss", -col("gain")),
        ["shard", "target"],
        "node",
        num_buckets,
        ["loss"],
    )
    return ranked.join(broadcast(quotas_df), ["shard", "target"]).filter(
        "number < quota"
    )


def _with_running_offset(
    df: DataFrame,
    group_cols: list[str],
    id_col: str,
    num_buckets: int,
    order_cols: Sequence[str] = (),
    weight: str = "1",
) -> DataFrame:
    """Add `number`, the total `weight` of the preceding rows in the group.

    Groups are split into hash buckets, so that no task sorts more than one bucket of a group.
    """
    bucket_cols = [*group_cols, *order_cols, "bucket"]
    row_weight = expr(weight)
    df = df.withColumn("bucket", pmod(xxhash64(id_col), lit(num_buckets)))
    bucket_offset = F.sum("total").over(
        Window.partitionBy(*group_cols).orderBy(*order_cols, "bucket")
    ) - col("total")
    offsets_df = (
        df.groupBy(bucket_cols)
        .agg(F.sum(row_weight).alias("total"))
        .select(*bucket_cols, bucket_offset.alias("before"))
    )
    row_offset = (
        col("before")
        + F.sum(row_weight).over(Window.partitionBy(*bucket_cols).orderBy(id_col))
        - row_weight
    )
    return (
        df.join(offsets_df, bucket_cols)
        .withColumn("number", row_offset)
        .drop("bucket", "before")
    )


def _range_index(offset: Column, sizes: list[int]) -> Column:
    """Return the index of the range containing `offset`, given consecutive ranges of the specified sizes."""
    return F.size(F.filter(lit(list(accumulate(sizes))), lambda end: end <= offset))


def _fill_free_slots(
    numbered_nodes: DataFrame, shard_sizes: list[int], free_slots: list[int]
) -> DataFrame:
    """Place unassigned nodes (shard -1) in the free slots, filling shards in order."""
    is_unassigned = col("shard") < 0
    offset = col("number")
    range_ends = lit(list(accumulate(free_slots)))
    shard = _range_index(offset, free_slots)
    return numbered_nodes.select(
        "node",
        when(is_unassigned, shard).otherwise(col("shard")).alias("shard"),
        when(is_unassigned, lit(shard_sizes)[shard] - range_ends[shard] + offset)
        .otherwise(offset)
        .alias("slot"),
    )
