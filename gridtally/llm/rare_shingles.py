"""Prefix filtering on rare shingles, for texts that MinHash can't separate, such as pages sharing a template.

Shingles are ordered from rarest to most common. Two sets have no overlap before their first shared shingle, so the
suffix lengths from there give an exact upper bound on their overlap. Each rare shingle of a set therefore has a
maximum size (`largest`) for candidates that first match on it. A page with too much unique content is too large for
every other page of its template, and is compared with none of them. Full shingle sets are never shuffled here.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    lit,
    max_by,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gridtally.llm.ragged import to_list_array, run_start_mask, unpack_binary_array
from gridtally.llm.workers import Batches, map_batches
from gridtally.sources.scratch import materialize

# Member kinds. The core is a neighbourhood's largest component. Only a small set can be the smaller side of a pair.
_LARGE_OUTSIDER, _SMALL_OUTSIDER, _LARGE_CORE, _SMALL_CORE = _KINDS = range(4)
_BLOCKS_PER_STRIP = 256


def rare_prefixes(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the `prefix` of each `set_id`: the posting lists in which it can first match a candidate.

    `sets` has `set_id`, `size`, packed `shingles`, and the `label` of its current connected component. Shingles
    confined to one component are dropped, as they cannot link two components. Shingles with the same document
    frequency (`holders`) and lowest set id (`head`) form one posting list, with a `key`, `head` and `largest`.
    """
    schema = "shingle long, members array<struct<set_id: long, size: long>>, low long, high long"
    postings = map_batches(
        sets.select("set_id", "size", "label", "shingles"), _build_posting_lists, schema
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.sum(size("members")).alias("holders"),
        F.min(array_min("members.set_id")).alias("head"),
        (F.min("low") < F.max("high")).alias("open"),
    )
    # Materialize first, because Spark only splits a skewed key when both join inputs are plain relations.
    shared_postings = postings.join(
        materialize(shingle_stats.filter("open"), "shingle-counts"), "shingle"
    )
    list_counts = (
        shared_postings.select(inline("members"), "holders", "head")
        .groupBy("set_id", "size", "holders", "head")
        .count()
    )
    suffix_size = F.sum("count").over(
        Window.partitionBy("set_id").orderBy(desc("holders"), desc("head"))
    )
    prefix_lists = list_counts.withColumn("rest", suffix_size).filter(
        100 * col("rest") >= min_percent * col("size")
    )
    max_candidate_size = expr(
        f"{100 + min_percent} * rest DIV {min_percent} - size"
    ).alias("largest")
    entry = struct(
        "holders", "head", xxhash64("holders", "head").alias("key"), max_candidate_size
    )
    prefixes = prefix_lists.groupBy("set_id").agg(
        sort_array(collect_list(entry)).alias("prefix")
    )
    return materialize(prefixes, "rare-prefixes")


def plan_block_comparisons(
    prefixes: DataFrame, sets: DataFrame, block_size: int
) -> DataFrame:
    """Return the `neighbourhood` and `block` of every comparison a `set_id` needs so that no link is missed.

    Posting lists with the same head form a neighbourhood. Its members of each kind are hashed into blocks whose
    `places` sum to about `block_size`. Two blocks are compared if their size bounds allow a cross-component link.
    """
    assignments = materialize(_assign_blocks(prefixes, sets, block_size), "placed-sets")
    # Materialize first, or the task that pairs a neighbourhood's blocks could also have to expand all their members.
    block_pairs = materialize(_pair_blocks(assignments), "invitations")
    return assignments.join(block_pairs, ["neighbourhood", "own"]).select(
        "set_id", "neighbourhood", "block"
    )


def _pair_blocks(assignments: DataFrame) -> DataFrame:
    """Return the comparisons that each `own` block takes part in.

    The right side of the join is split into strips, so that no single task pairs an entire neighbourhood.
    """
    summaries = assignments.groupBy("neighbourhood", "kind", "own").agg(
        struct(F.min("size").alias("size"), F.max("largest").alias("largest")).alias(
            "best"
        ),
        struct(F.min("label").alias("low"), F.max("label").alias("high")).alias(
            "labels"
        ),
    )
    summaries = materialize(summaries, "block-summaries")
    kind = col("kind")
    block = struct("own", "best.*", "labels.*")
    right_kinds = when(kind == _SMALL_OUTSIDER, lit(list(_KINDS))).when(
        kind == _SMALL_CORE, lit([_LARGE_OUTSIDER])
    )
    left_blocks = summaries.select(
        "neighbourhood", explode(right_kinds).alias("kind"), block.alias("a")
    )
    strip = expr(f"own DIV {len(_KINDS) * _BLOCKS_PER_STRIP}").alias("strip")
    right_blocks = summaries.select("neighbourhood", "kind", strip, block.alias("b"))
    strips = materialize(right_blocks.drop("b").distinct(), "strips")
    pairs = (
        left_blocks.join(strips, ["neighbourhood", "kind"])
        .join(right_blocks, strips.columns)
        .filter(
            "a.size <= b.largest AND b.size <= a.largest AND least(a.low, b.low) < greatest(a.high, b.high)"
            f" AND (kind != {_SMALL_OUTSIDER} OR a.own <= b.own)"
        )
    )
    block_id = explode(array_distinct(array("a.own", "b.own"))).alias("own")
    return pairs.select(
        "neighbourhood", block_id, xxhash64("a.own", "b.own").alias("block")
    )


def _assign_blocks(prefixes: DataFrame, sets: DataFrame, block_size: int) -> DataFrame:
    """Assign a `kind` and a block (`own`) to each member that could have a match in its neighbourhood."""
    entries = prefixes.select("set_id", inline("prefix")).withColumnRenamed(
        "head", "neighbourhood"
    )
    members = entries.groupBy("set_id", "neighbourhood").agg(
        F.max("largest").alias("largest")
    )
    members = members.join(sets.select("set_id", "label", "size", "places"), "set_id")
    size_bounds = F.min("size").alias("size"), F.max("largest").alias("largest")
    components = members.groupBy("neighbourhood", "label").agg(
        F.sum("places").alias("places"), *size_bounds
    )
    neighbourhood_stats = components.groupBy("neighbourhood").agg(
        max_by("label", struct("places", "label")).alias("core"),
        struct(*size_bounds).alias("best"),
    )
    members = members.join(
        materialize(neighbourhood_stats, "neighbourhoods"), "neighbourhood"
    )
    base_kind = when(col("label") == col("core"), _LARGE_CORE).otherwise(
        _LARGE_OUTSIDER
    )
    candidates = members.filter("size <= best.largest AND best.size <= largest")
    candidates = candidates.withColumn(
        "kind", base_kind + (col("size") <= col("largest")).cast("int")
    )
    block_counts = candidates.groupBy("neighbourhood", "kind").agg(
        ceil(F.sum("places") / block_size).alias("blocks")
    )
    block_id = pmod(xxhash64("set_id", "neighbourhood"), "blocks") * len(_KINDS) + col(
        "kind"
    )
    return candidates.join(
        materialize(block_counts, "block-counts"), ["neighbourhood", "kind"]
    ).withColumn("own", block_id)


def _build_posting_lists(batches: Batches) -> Batches:
    """Build each shingle's posting list within a batch, along with its minimum and maximum component label.

    Pre-aggregating means that a template's shingles are shuffled only once per batch.
    """
    for batch in batches:
        offsets, shingles = unpack_binary_array(batch["shingles"], np.int64)
        order = np.argsort(shingles)
        row_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))[order]
        shingles = shingles[order]
        starts = np.flatnonzero(run_start_mask(shingles))
        labels = batch["label"].to_numpy()[row_indices]
        members = batch.select(["set_id", "size"]).to_struct_array().take(row_indices)
        label_bounds = {
            "low": np.minimum.reduceat(labels, starts),
            "high": np.maximum.reduceat(labels, starts),
        }
        postings = {
            "shingle": shingles[starts],
            "members": to_list_array(np.append(starts, len(row_indices)), members),
        }
        yield pa.record_batch(postings | label_bounds)
