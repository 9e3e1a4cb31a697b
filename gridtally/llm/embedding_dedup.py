"""Near-duplicate detection for embeddings, using spherical k-means cells and blocked cosine similarity.

1. Vectors that can be compared start in one cell. Large cells are split level by level, each with its own k-means
   model, so no centroid table is ever collected or broadcast.
2. A cell's core vectors are linked without pairwise comparison, so a large cluster of duplicates takes linear time.
3. Non-core (`loose`) vectors are compared with their whole cell in bounded blocks, regardless of the cell's size.
4. Tasks return link counts and a spanning forest, never individual pairs.

A pair can appear in several cells and is counted only in the first. To track this, each cell member records the
lower-numbered sibling cells it was also assigned to, at every level, in the `earlier` column.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    exists,
    explode,
    explode_outer,
    forall,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from gridtally.llm.components import connected_components
from gridtally.llm.frames import filter_by_key
from gridtally.llm.ragged import as_matrix, to_list_array, lengths_to_offsets
from gridtally.llm.spherical import CosineSearch, find_component_roots
from gridtally.sources.scratch import materialize, materialize_step

_MEMBER_COLUMNS = ("vec_id", "vector", "cell", "earlier", "core", "settled")
# The initial split is not worth its overhead for fewer vectors than this.
_MIN_SPLIT_SIZE = 64
_ASSIGN_BATCH_SIZE = 2048


def find_near_duplicate_vectors(
    df: DataFrame, within: str | None = None, search: CosineSearch = CosineSearch()
) -> DataFrame:
    """Group rows of `vec_id` and `embedding` into connected components of near-duplicates.

    Vectors are compared only if they have the same dimension and the same non-null value in the `within` column.
    For each row, returns `vec_id`, `n_links` (the number of directly linked vectors), `component_id` (the smallest
    id in its component) and `kept` (whether the row has that id).

    The cosine threshold is inclusive. Vectors that are null, empty or zero, or contain a null or non-finite element,
    are never linked. Vectors are compared in full, whatever their dimension. Duplicate rows count as one vector.
    Different vectors with the same id share a component, and their link counts are summed. A row with a null id has
    no links or component and is kept. Other columns are ignored. Empty input produces empty output.
    """
    group_key = col(within).cast("string") if within else lit("")
    df = df.select(
        col("vec_id").cast("long"),
        col("embedding").alias("vector"),
        group_key.alias("group"),
    )
    is_valid = forall("vector", lambda x: F.abs(x) < float("inf")) & exists(
        "vector", lambda x: x != 0
    )

    def find_components() -> DataFrame:
        root_cell = concat_ws(":", size("vector"), "group").alias("cell")
        vectors = (
            df.filter(is_valid)
            .dropna()
            .select("vec_id", "vector", root_cell)
            .distinct()
        )
        cells = _build_leaf_cells(materialize(vectors, "vectors"), search)
        links = materialize(
            _compare_block_pairs(cells, search).union(_count_core_links(cells)),
            "vector-links",
        )
        components = connected_components(links.select("vec_id", "root")).toDF(
            "vec_id", "component_id"
        )
        degrees = (
            links.groupBy("vec_id")
            .agg(F.sum("n_links").alias("n_links"))
            .join(components, "vec_id", "left")
        )
        return df.join(degrees, "vec_id", "left").select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            coalesce("component_id", "vec_id").alias("component_id"),
            isnull("component_id").alias("kept"),
        )

    return materialize_step(df.sparkSession, "near-duplicate-vectors", find_components)


def drop_near_duplicate_vectors(
    df: DataFrame, within: str | None = None, search: CosineSearch = CosineSearch()
) -> DataFrame:
    """Keep one id per component found by `find_near_duplicate_vectors`, preserving all input columns."""
    duplicate_ids = (
        find_near_duplicate_vectors(df, within, search)
        .filter("NOT kept")
        .select("vec_id")
    )
    return filter_by_key(df, col("vec_id"), duplicate_ids, "left_anti")


def _hash_bucket(num_buckets: Column | str, salt: str) -> Column:
    """Assign each member a bucket in `[0, num_buckets)` that is stable across runs and partitionings."""
    return pmod(xxhash64("vec_id", "vector", "cell", lit(salt)), num_buckets)


def _sizes(members: DataFrame) -> DataFrame:
    return members.groupBy("cell").agg(
        count_if(~col("core")).alias("loose"), count_if("core").alias("in_core")
    )


def _build_leaf_cells(vectors: DataFrame, search: CosineSearch) -> DataFrame:
    """Return the members of all leaf cells: those that are small enough or not worth splitting (`settled`)."""
    defaults = {
        "earlier": array().cast("array<int>"),
        "core": lit(False),
        "settled": lit(False),
    }
    members = vectors.withColumns(defaults)
    leaves = []
    limit = min(_MIN_SPLIT_SIZE, search.cell_size)
    while True:
        oversized = materialize(
            _sizes(members.filter("NOT settled")).filter(col("loose") > limit),
            "large-cells",
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, leaves, members)
        leaves.append(members.join(oversized, "cell", "left_anti"))
        members = materialize(
            _split_large_cells(members, oversized, len(leaves), search), "cells"
        )
        limit = search.cell_size


def _split_large_cells(
    members: DataFrame, large_cells: DataFrame, level: int, search: CosineSearch
) -> DataFrame:
    """Fit centroids on a sample of each large cell, then assign its members to child cells in bounded batches."""
    num_parts = ceil((col("loose") + col("in_core")) / _ASSIGN_BATCH_SIZE)
    members = members.join(large_cells.withColumn("parts", num_parts), "cell")
    # Stratify the sample so that a very large core does not crowd out the non-core vectors.
    stratum_size = when(col("core"), col("in_core")).otherwise(col("loose"))
    sample = members.withColumn("lot", _hash_bucket(stratum_size, "sample")).filter(
        col("lot") < search.sample_size
    )
    models = sample.groupBy("cell").applyInArrow(
        _make_fit_fn(search), "cell string, parts long, centroids binary"
    )
    part_id = explode(sequence(lit(0).cast("long"), col("parts") - 1))
    part_models = (
        materialize(models, "centroids")
        .withColumn("part", part_id)
        .groupBy("cell", "part")
    )

    bucketed = members.select(
        *_MEMBER_COLUMNS, _hash_bucket("parts", "part").alias("part")
    )
    null_int_array = lit(None).cast("array<int>")
    schema = bucketed.withColumns(
        {"joined": null_int_array, "cores": null_int_array}
    ).schema
    assigned = (
        bucketed.groupBy("cell", "part")
        .cogroup(part_models)
        .applyInArrow(_make_assign_fn(search), schema)
    )
    children = assigned.select("*", explode_outer("joined").alias("child"))
    child = col("child")
    siblings = transform(
        F.filter("joined", lambda n: n < child),
        lambda n: level * search.max_children + n,
    )
    child_columns = {
        "cell": concat_ws("/", child, "cell"),
        "earlier": concat("earlier", siblings),
        "core": coalesce(array_contains("cores", child), "core"),
        "settled": child.isNull(),
    }
    return children.withColumns(child_columns).select(*_MEMBER_COLUMNS)


def _make_fit_fn(search: CosineSearch) -> Callable[[pa.Table], pa.Table]:
    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by([("lot", "ascending"), ("vec_id", "ascending")])
        centroids = search.centroids(
            as_matrix(sample["vector"]),
            sample["core"].to_numpy(),
            sample["loose"][0].as_py(),
        )
        serialized = pa.array(
            [b"" if centroids is None else centroids.tobytes()], pa.binary()
        )
        return (
            sample[:1].select(["cell", "parts"]).append_column("centroids", serialized)
        )

    return fit


def _make_assign_fn(search: CosineSearch) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def assign(members: pa.Table, model: pa.Table) -> pa.Table:
        vectors = as_matrix(members["vector"])
        centroid_bytes = b"".join(model["centroids"].to_pylist())
        masks = [np.zeros((len(members), 0), bool)] * 2
        if len(members) and centroid_bytes:
            masks = search.assign(
                vectors, np.frombuffer(centroid_bytes).reshape(-1, vectors.shape[1])
            )
        for name, mask in zip(("joined", "cores"), masks):
            children = to_list_array(
                lengths_to_offsets(mask.sum(axis=1)), mask.nonzero()[1].astype(np.int32)
            )
            members = members.append_column(name, children)
        return members

    return assign


def _count_core_links(cells: DataFrame) -> DataFrame:
    """Return each core member's `n_links` within its core, computed per distinct `earlier`, and the core's min id."""
    core = cells.filter("core")
    cell_window = Window.partitionBy("cell")
    groups = core.groupBy("cell", "earlier").agg(
        count("*").alias("members"), F.min("vec_id").alias("root")
    )
    cell_groups = collect_list(struct("earlier", "members")).over(cell_window)
    groups = groups.withColumns(
        {"kinds": cell_groups, "root": F.min("root").over(cell_window)}
    )
    uncounted_groups = F.filter(
        "kinds", lambda group: ~arrays_overlap(group["earlier"], "earlier")
    )
    self_link = (size("earlier") == 0).cast("long")
    n_links = aggregate(
        uncounted_groups, -self_link, lambda acc, group: acc + group["members"]
    )
    link_counts = materialize(
        groups.select("cell", "earlier", n_links.alias("n_links"), "root"), "cores"
    )
    return core.join(link_counts, ["cell", "earlier"]).select(
        "vec_id", "n_links", "root"
    )


def _compare_block_pairs(cells: DataFrame, search: CosineSearch) -> DataFrame:
    """Return each member's `n_links` and component `root` id for every block pair that includes a non-core block.

    Core blocks are numbered after the non-core blocks, except that the first core block is included in each
    non-core block's self-comparison. A typical cell therefore needs only one block pair.
    """
    block_counts = {
        name: ceil(col(name) / search.cell_size) for name in ("loose", "in_core")
    }
    cell_blocks = (
        _sizes(cells)
        .filter("loose > 0 AND loose + in_core > 1")
        .withColumns(block_counts)
    )
    members = cells.join(materialize(cell_blocks, "cell-blocks"), "cell")
    n_loose = col("loose")
    is_core = col("core")
    bucket = col("own")
    members = members.withColumn(
        "own", _hash_bucket(when(is_core, col("in_core")).otherwise(n_loose), "block")
    )
    n_pairs = when(is_core, n_loose).otherwise(
        n_loose + greatest(col("in_core") - 1, lit(0))
    )
    members = members.withColumn(
        "other", explode(sequence(lit(0).cast("long"), n_pairs - 1))
    )
    block_id = (
        when(~is_core, bucket)
        .when(bucket > 0, n_loose + bucket - 1)
        .otherwise(col("other"))
    )
    first = least(block_id, "other")
    second = greatest(block_id, "other")
    paired = members.withColumns(
        {"first": first, "second": second, "host": ~is_core & (bucket == first)}
    )
    block_pairs = paired.select(
        "cell", "first", "second", "host", "vec_id", "vector", "earlier"
    )

    def compare(block_pair: pa.Table) -> pa.Table:
        return _link_blocks(block_pair.sort_by("vec_id"), search)

    return block_pairs.groupBy("cell", "first", "second").applyInArrow(
        compare, "vec_id long, n_links long, root long"
    )


def _link_blocks(blocks: pa.Table, search: CosineSearch) -> pa.Table:
    """Compare the first block's rows (`host`) with the remaining rows, and with each other in a self-comparison."""
    vectors = as_matrix(blocks["vector"])
    is_left = blocks["host"].to_numpy()
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(~is_left | (blocks["first"][0] == blocks["second"][0]))
    is_linked = search.linked(vectors[left], vectors[right]) & (
        ~is_left[right] | (left[:, None] < right)
    )

    earlier = blocks["earlier"].combine_chunks()
    siblings, sibling_idx = np.unique(earlier.flatten().to_numpy(), return_inverse=True)
    membership = np.zeros((len(blocks), len(siblings)), np.float32)
    membership[pc.list_parent_indices(earlier).to_numpy(), sibling_idx] = 1
    left_idx, right_idx = np.nonzero(
        is_linked & (membership[left] @ membership[right].T == 0)
    )

    edges = (left[left_idx], right[right_idx])
    ids = blocks["vec_id"].to_numpy()
    degrees = np.bincount(np.concatenate(edges), minlength=len(ids))
    result = pa.table(
        {
            "vec_id": ids,
            "n_links": degrees,
            "root": ids[find_component_roots(len(ids), *edges)],
        }
    )
    return result.filter(degrees > 0)
