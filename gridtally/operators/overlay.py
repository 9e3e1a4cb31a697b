"""Aggregate overlapping time spans without joining each span to every segment it covers.

Each key's start and end boundaries are indexed in time order. As in a segment tree, any index range decomposes into
a few aligned blocks with power-of-two sizes, and each segment belongs to one block of each size. Spans are therefore
aggregated per block, and blocks per segment, using equi-joins on O(n log n) rows. No subtraction is involved, so
`max` is supported and sums have no floating-point cancellation error.
"""

from collections.abc import Callable, Mapping, Sequence
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    flatten,
    floor,
    inline,
    length,
    lit,
    nullif,
    sequence,
    struct,
    transform,
    when,
)

from gridtally.names import TIME
from gridtally.operators.timeline import with_running_aggregate
from gridtally.sources.scratch import materialize

FROM, TO = "from_utc", "to_utc"


def aggregate_overlapping_spans(
    spans: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Split each key's timeline at every span boundary, and aggregate the spans active in each segment.

    Spans and segments are half-open ranges from `from_utc` to a later `to_utc`, or open-ended if `to_utc` is null.
    Segments with no active span are omitted. `measures` maps column names to aggregate functions that can be
    reapplied to their partial results, such as `sum` and `max`. Keys must not be null.
    """
    open_end_sentinel = expr("TIMESTAMP_NTZ '+100000-01-01'")
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in measures.items()]
    spans = materialize(
        spans.groupBy(*keys, FROM, coalesce(TO, open_end_sentinel).alias(TO)).agg(
            *agg_exprs
        ),
        "spans",
    )
    boundaries = spans.select(
        *keys, explode(array(FROM, TO)).alias(TIME), lit(1).alias("one")
    ).distinct()
    indexed_boundaries = materialize(
        with_running_aggregate(boundaries, keys, "place", "one", F.sum, add), "cuts"
    )

    def alias_boundaries(time_col: str, index_col: str) -> DataFrame:
        # Force a sort-merge join. Based on file size, Spark would broadcast the boundaries even after they expand by a factor of log n.
        return indexed_boundaries.select(
            *keys, col(TIME).alias(time_col), col("place").alias(index_col)
        ).hint("merge")

    starts = alias_boundaries(FROM, "first")
    ends = alias_boundaries(TO, "after")
    covering_blocks = inline(_blocks_covering_range(col("first"), col("after")))
    span_blocks = (
        spans.join(starts, [*keys, FROM])
        .join(ends, [*keys, TO])
        .select(*keys, *measures, covering_blocks)
    )
    block_keys = [*keys, "size", "block"]
    segment_blocks = starts.select("*", inline(_blocks_containing(col("first"))))
    segments = segment_blocks.join(
        span_blocks.groupBy(block_keys).agg(*agg_exprs), block_keys
    )
    segments = (
        segments.groupBy(*keys, FROM, (col("first") + 1).alias("after"))
        .agg(*agg_exprs)
        .join(ends, [*keys, "after"])
    )
    return segments.select(
        *keys, FROM, nullif(col(TO), open_end_sentinel).alias(TO), *measures
    )


def _block_sizes_up_to(limit: Column) -> Column:
    return transform(
        sequence(lit(0), length(F.bin(limit)) - 1),
        lambda exponent: F.pow(2, exponent).cast("long"),
    )


def _block(size: Column, block_index: Column) -> Column:
    return struct(size.alias("size"), block_index.alias("block"))


def _blocks_containing(segment_index: Column) -> Column:
    """Return the blocks that contain a segment. Indices are 1-based, so no span covers block 0 of any size."""
    return transform(
        _block_sizes_up_to(segment_index),
        lambda size: _block(size, floor(segment_index / size)),
    )


def _blocks_covering_range(start_index: Column, end_index: Column) -> Column:
    """Decompose the range [start_index, end_index) into maximal aligned blocks, at most two of each size."""

    def get_edge_blocks(size: Column) -> Column:
        low = ceil(start_index / size)
        high = floor(end_index / size)
        left = when(low % 2 == 1, _block(size, low))
        right = when(high % 2 == 1, _block(size, high - 1))
        return F.filter(
            array(left, right), lambda block: block.isNotNull() & (low < high)
        )

    return flatten(
        transform(_block_sizes_up_to(end_index - start_index), get_edge_blocks)
    )
