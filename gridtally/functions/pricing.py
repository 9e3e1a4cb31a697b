"""Imbalance pricing expressions for deviations from a schedule.

Delivering more than scheduled is *long* and positive; delivering less is *short* and negative.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import avg, col, greatest, lit, try_divide, when

from gridtally.functions.columns import all_not_null
from gridtally.names import PRICES


@dataclass(frozen=True)
class SettlementResult:
    """Settlement of one schedule for one interval. A null input propagates to every field that depends on it."""

    imbalance_mwh: Column
    settlement_eur: Column
    cost_eur: Column


def settle(schedule: Column, prefix: str = "") -> SettlementResult:
    """Settle a schedule at the long or short price, depending on the sign of the interval's imbalance.

    The cost is relative to selling the actual output day-ahead, so a perfect forecast costs 0.
    `prefix` selects an alternative set of actual and price columns, such as the first published values.
    """
    imbalance_mwh = (col(f"{prefix}actual_mw") - schedule) * col("interval_hours")
    price = when(imbalance_mwh >= 0, col(f"{prefix}price_long")).otherwise(
        col(f"{prefix}price_short")
    )
    return SettlementResult(
        imbalance_mwh,
        imbalance_mwh * price,
        imbalance_mwh * (col(f"{prefix}price_day_ahead") - price),
    )


def long_spread() -> Column:
    """Return the day-ahead price minus the long price."""
    return col("price_day_ahead") - col("price_long")


def single_price_cost(schedule: Column, spread: Column) -> Column:
    """Return a schedule's imbalance cost under single pricing, where the same spread applies in both directions."""
    return (col("actual_mw") - schedule) * col("interval_hours") * spread


def mean_penalties() -> tuple[Column, Column]:
    """Aggregate: return `c_long` and `c_short`, the mean loss per MWh on each side, over rows that have all prices.

    Negative losses are clipped to 0, so that profitable intervals cannot offset losses.
    """

    def mean_loss(spread: Column) -> Column:
        return avg(when(all_not_null(PRICES), greatest(spread, lit(0.0))))

    short_spread = col("price_short") - col("price_day_ahead")
    return mean_loss(long_spread()).alias("c_long"), mean_loss(short_spread).alias(
        "c_short"
    )


def optimal_quantile(c_long: Column, c_short: Column) -> Column:
    """The output quantile (tau) at which both penalties balance; null if neither side loses."""
    return try_divide(c_long, c_long + c_short)
