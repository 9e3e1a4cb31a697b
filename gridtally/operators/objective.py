"""Cost-sensitive training objective: the target quantile and sample weights for optimizing euros instead of MW error.

All statistics are computed from each fit's own training rows. Computing them over all rows would leak
future prices into earlier models.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    percentile,
    try_divide,
    when,
)

from gridtally.functions.columns import all_not_null
from gridtally.functions.pricing import optimal_quantile, long_spread, mean_penalties
from gridtally.names import PRICES

TAU_MIN, TAU_MAX = 0.05, 0.95
WEIGHT_CAP_QUANTILE = 0.99
WEIGHT_FLOOR = 0.05


def cost_optimal_tau(training_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each fit's mean penalties and cost-optimal quantile `tau` from the rows that have all prices.

    Under single imbalance pricing, cost is linear in the schedule and has no such optimum. In that case,
    or when prices are missing, `tau` is null and `objective` falls back to 'mw'.
    """
    has_prices = all_not_null(PRICES)
    fit_stats = training_df.groupBy(*keys).agg(
        count("*").alias("n_train"),
        count_if(has_prices).alias("n_priced"),
        *mean_penalties(),
        bool_or(has_prices & (col("price_long") != col("price_short"))).alias("dual"),
    )
    raw_tau = optimal_quantile(col("c_long"), col("c_short"))
    clamped_tau = (
        when(raw_tau < TAU_MIN, TAU_MIN)
        .when(raw_tau > TAU_MAX, TAU_MAX)
        .otherwise(raw_tau)
    )
    return (
        fit_stats.withColumn("tau", when(col("dual"), clamped_tau))
        .withColumn("objective", when(col("tau").isNull(), "mw").otherwise("euros"))
        .drop("dual")
    )


def cost_weights(training_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `abs_spread` and a sample `weight`: the cost of an error in each row, relative to the fit's mean.

    Spreads are capped so that one scarcity hour cannot dominate, and missing spreads are imputed with the median.
    A weight floor keeps low-cost rows in training. A fit without any spread gets null weights and should be trained unweighted.
    """
    fit_window = Window.partitionBy(*keys)
    spread = col("abs_spread")
    median = col("_quantiles")[0]
    cap = col("_quantiles")[1]
    df = training_df.withColumn("abs_spread", F.abs(long_spread()))
    df = df.withColumn(
        "_quantiles", percentile(spread, [0.5, WEIGHT_CAP_QUANTILE]).over(fit_window)
    )
    df = df.withColumn(
        "_capped", when(spread > cap, cap).otherwise(coalesce(spread, median))
    )
    df = df.withColumn("_mean", avg("_capped").over(fit_window))
    normalized_spread = try_divide("_capped", "_mean")
    weight = when(normalized_spread < WEIGHT_FLOOR, WEIGHT_FLOOR).otherwise(
        normalized_spread
    )
    return df.withColumn("weight", weight).drop("_quantiles", "_capped", "_mean")
