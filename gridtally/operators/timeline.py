"""Exact time-ordered window operations that avoid processing a whole series in one task.

Each operator partitions a series into calendar blocks, evaluates its window per block and exchanges
only the data needed across blocks: boundary rows, an overlap of recent rows, or one aggregate per block.
Keys must not be null, and timestamps must be unique per key.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lead,
    lit,
    posexplode,
    sequence,
    when,
)

from gridtally.functions.market_time import interval_literal, epoch_seconds
from gridtally.names import TIME
from gridtally.operators.zone_parts import get_zone_partition_count

BLOCK_DURATION = timedelta(days=30)


def block_index(timestamp: Column, duration: timedelta = BLOCK_DURATION) -> Column:
    """Return the index of the calendar block that contains a timestamp."""
    return floor(epoch_seconds(timestamp) / duration.total_seconds())


def with_row_offsets(
    df: DataFrame,
    keys: Sequence[str],
    offsets: Mapping[str, tuple[str, int]],
    order_by: str = TIME,
    block: timedelta = BLOCK_DURATION,
) -> DataFrame:
    """Add a column per `name: (source, offset)`: a lead of `source`, or a lag if the offset is negative.

    Interior rows are resolved within their block. The few boundary rows are resolved against the
    boundary rows of the series' other blocks, which is correct for any gap and any block size. Input
    that retains its blocks from `with_lookback_columns` reuses them and is not shuffled again. Input
    partitioned with `repartition_by_zone` already has each series colocated and needs no blocks.
    """
    if "zone" in keys and get_zone_partition_count(df):
        series_window = Window.partitionBy(*keys).orderBy(order_by)
        offset_exprs = {
            name: lead(source, offset).over(series_window)
            for name, (source, offset) in offsets.items()
        }
        return df.drop("_block").withColumns(offset_exprs)
    max_offset = max(abs(offset) for _, offset in offsets.values())
    block_window = Window.partitionBy(*keys, "_block").orderBy(order_by)
    row_number = F.row_number().over(block_window)
    block_row_count = count("*").over(
        block_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    in_block_exprs = {
        name: lead(source, offset).over(block_window)
        for name, (source, offset) in offsets.items()
    }
    bucketed_df = (
        df
        if "_block" in df.columns
        else df.withColumn("_block", block_index(col(order_by), block))
    )
    windowed_df = bucketed_df.withColumns(
        {
            "_before": row_number - 1,
            "_after": block_row_count - row_number,
            **in_block_exprs,
        }
    )

    def is_within_block(offset: int) -> Column:
        return col("_before" if offset < 0 else "_after") >= abs(offset)

    is_interior = is_within_block(-max_offset) & is_within_block(max_offset)
    boundary_window = Window.partitionBy(*keys).orderBy(order_by)
    boundary_exprs = {
        name: when(is_within_block(offset), col(name)).otherwise(
            lead(source, offset).over(boundary_window)
        )
        for name, (source, offset) in offsets.items()
    }
    # Both branches reuse the same shuffle, and only the boundary rows are shuffled again.
    return (
        windowed_df.filter(is_interior)
        .union(windowed_df.filter(~is_interior).withColumns(boundary_exprs))
        .drop("_block", "_before", "_after")
    )


class LookbackWindows:
    """Time-based window frames over preceding rows. See `with_lookback_columns`."""

    def __init__(self, window: WindowSpec):
        self._window = window

    def exactly(self, lag: timedelta) -> WindowSpec:
        """Return a frame containing only the row exactly `lag` earlier, if it exists."""
        seconds = int(lag.total_seconds())
        return self._window.rangeBetween(-seconds, -seconds)

    def sum_between(
        self, value: Column, max_lag: timedelta, min_lag: timedelta
    ) -> Column:
        """Sum `value` over the rows from `max_lag` to `min_lag` earlier, inclusive, defaulting to 0.

        Uses a difference of running sums, because a sliding frame would cost O(rows * frame width).
        """

        def running_sum(lag_seconds: int) -> Column:
            frame = self._window.rangeBetween(Window.unboundedPreceding, -lag_seconds)
            return coalesce(F.sum(value).over(frame), lit(0))

        return running_sum(int(min_lag.total_seconds())) - running_sum(
            int(max_lag.total_seconds()) + 1
        )


def with_lookback_columns(
    df: DataFrame,
    keys: Sequence[str],
    max_lookback: timedelta,
    build_columns: Callable[[LookbackWindows], Mapping[str, Column]],
    keep_blocks: bool = False,
) -> DataFrame:
    """Add window columns that look back by at most `max_lookback`.

    Rows within `max_lookback` of their block's end are replicated into the next block, so one shuffle is
    enough. With `keep_blocks`, a later `with_row_offsets` on the same keys reuses that shuffle. Input
    partitioned with `repartition_by_zone` already has each series colocated and needs no blocks.
    """
    if "zone" in keys and get_zone_partition_count(df):
        lookback = LookbackWindows(Window.partitionBy(*keys).orderBy("_at"))
        return (
            df.withColumn("_at", epoch_seconds(col(TIME)))
            .withColumns(dict(build_columns(lookback)))
            .drop("_at")
        )
    block_duration = max(BLOCK_DURATION, max_lookback)
    source_block = block_index(col(TIME), block_duration)
    target_blocks = sequence(
        source_block,
        block_index(col(TIME) + interval_literal(max_lookback), block_duration),
    )
    replicated_df = df.select(
        "*",
        epoch_seconds(col(TIME)).alias("_at"),
        posexplode(target_blocks).alias("_copy", "_block"),
    )
    lookback = LookbackWindows(Window.partitionBy(*keys, "_block").orderBy("_at"))
    result_df = (
        replicated_df.withColumns(dict(build_columns(lookback)))
        .filter("_copy = 0")
        .drop("_at", "_copy")
    )
    return result_df if keep_blocks else result_df.drop("_block")


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    input_col: str,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
    block: timedelta = BLOCK_DURATION,
) -> DataFrame:
    """Add `output_col`, the running aggregate of `input_col` per key, up to and including the current row.

    `combine` merges two non-null results of `aggregate`. `df` is scanned twice.
    """
    bucketed_df = df.withColumn("_block", block_index(col(TIME), block))
    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals_df = (
        bucketed_df.groupBy(*keys, "_block")
        .agg(aggregate(input_col).alias("_total"))
        .select(
            *keys,
            "_block",
            aggregate("_total").over(prior_blocks_window).alias("_carried")
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(TIME)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_agg = col("_carried")
    in_block_agg = col("_own")
    return (
        bucketed_df.withColumn("_own", aggregate(input_col).over(running_window))
        .join(prior_totals_df.hint("merge"), [*keys, "_block"])
        .select(
            *df.columns,
            coalesce(combine(prior_agg, in_block_agg), prior_agg, in_block_agg).alias(
                output_col
            )
        )
    )
