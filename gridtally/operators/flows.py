"""Cross-border flows. Positive values are exports, and each zone's results use only its own rows."""

import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    row_number,
    signum,
    when,
)

from gridtally.functions.columns import MW_PER_GW, FLOAT_TOLERANCE, round_for_sorting
from gridtally.names import TIME
from gridtally.operators.timeline import with_row_offsets, with_running_aggregate

# The source reports its own total under this border name. Its timestamps count, but it is not a real border.
_TOTAL_LABEL = "sum"


def exclude_total_rows(flows: DataFrame) -> DataFrame:
    """Filter out the totals reported by the source."""
    return flows.filter(col("border") != _TOTAL_LABEL)


def net_flows(flows: DataFrame) -> DataFrame:
    """Compute `net_mw` as export minus import per zone, border and timestamp. A missing direction counts as 0."""

    def flow_mw(direction: str) -> Column:
        return coalesce(F.max(when(col("direction") == direction, col("mw"))), lit(0.0))

    return flows.groupBy("zone", "border", TIME).agg(
        (flow_mw("export") - flow_mw("import")).alias("net_mw")
    )


def border_flow_means(flows: DataFrame) -> DataFrame:
    """Compute each border's mean net export over all of its zone's timestamps, ranked from import to export."""
    interval_counts = flows.groupBy("zone").agg(count_distinct(TIME).alias("intervals"))
    totals = (
        net_flows(exclude_total_rows(flows))
        .groupBy("zone", "border")
        .agg(F.sum("net_mw").alias("total"))
    )
    mean = col("total") / col("intervals")
    rank = row_number().over(
        Window.partitionBy("zone").orderBy(round_for_sorting(mean), "border")
    )
    return totals.join(interval_counts, "zone").select(
        "zone",
        "border",
        "intervals",
        (mean / MW_PER_GW).alias("mean_net_export_gw"),
        rank.alias("flow_rank"),
    )


def net_position(flows: DataFrame) -> DataFrame:
    """Compute `net_gw`, the net export across all borders, per zone and timestamp."""
    total = F.sum(when(col("border") != _TOTAL_LABEL, col("net_mw")).otherwise(0.0))
    net_gw = when(F.abs(total) < FLOAT_TOLERANCE, 0.0).otherwise(total / MW_PER_GW)
    return net_flows(flows).groupBy("zone", TIME).agg(net_gw.alias("net_gw"))


def sign_flips(positions: DataFrame) -> DataFrame:
    """Flag net position sign changes as `flipped`, with a running count in `flips_so_far`. Zero is a distinct sign."""
    lagged_df = with_row_offsets(positions, ["zone"], {"previous": ("net_gw", -1)})
    sign_changed = coalesce(signum("net_gw") != signum("previous"), lit(False))
    flagged_df = lagged_df.select(
        *positions.columns,
        sign_changed.alias("flipped"),
        sign_changed.cast("long").alias("flips")
    )
    return with_running_aggregate(
        flagged_df, ["zone"], "flips_so_far", "flips", F.sum, operator.add
    ).drop("flips")
