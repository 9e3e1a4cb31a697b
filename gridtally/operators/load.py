"""Load forecast accuracy, residual load (load minus wind and solar), and its relationship to prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    median,
    try_divide,
)

from gridtally.functions.columns import MW_PER_GW, FLOAT_TOLERANCE, correlation
from gridtally.functions.market_time import local_hour
from gridtally.names import RENEWABLES, TIME
from gridtally.operators.generation import renewable_output
from gridtally.operators.joins import align_series, salted_join
from gridtally.operators.prices import day_ahead_prices
from gridtally.settings import DEFAULT_SETTINGS, Settings

MERIT_ORDER_BINS = 12


def load_forecast_error(readings: DataFrame) -> DataFrame:
    """Compute the MAPE and bias of the load forecast per zone. Rows with zero actual load are excluded from the MAPE."""
    error = col("actual_load") - col("forecast_load")
    return (
        readings.dropna(subset=["actual_load", "forecast_load"])
        .distinct()
        .groupBy("zone")
        .agg(
            count("*").alias("intervals"),
            (100 * avg(try_divide(F.abs(error), "actual_load"))).alias("mape_pct"),
            (avg(error) / MW_PER_GW).alias("bias_gw"),
        )
    )


def residual_load(
    log: DataFrame, readings: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute load minus wind and solar output for timestamps that have load, renewable output and a price."""
    load = readings.select("zone", TIME, col("actual_load").alias("load_mw")).distinct()
    renewable_mw = sum(
        coalesce(f"actual {technology}", lit(0.0)) for technology in RENEWABLES
    )
    renewables = renewable_output(log).select(
        "zone", TIME, renewable_mw.alias("renewable_mw")
    )
    return align_series(load, renewables, day_ahead_prices(log)).select(
        "zone",
        TIME,
        "load_mw",
        "renewable_mw",
        ((col("load_mw") - col("renewable_mw")) / MW_PER_GW).alias("residual_gw"),
        "price",
        local_hour(col(TIME), settings.timezone).alias("local_hour"),
    )


def residual_price_corr(residual_df: DataFrame) -> DataFrame:
    """Compute the correlation between price and residual load per zone."""
    return residual_df.groupBy("zone").agg(
        count("*").alias("aligned_intervals"),
        correlation(col("price"), col("residual_gw")).alias("residual_price_corr"),
    )


def merit_order_curve(
    residual_df: DataFrame, num_bins: int = MERIT_ORDER_BINS
) -> DataFrame:
    """Compute the median residual load and price in equal-width bins of each zone's residual load.

    Bins include their upper edge, and the first bin also includes the minimum. `residual_df` is scanned twice.
    """
    residual_gw = col("residual_gw")
    zone_ranges = residual_df.groupBy("zone").agg(
        F.min(residual_gw).alias("low"),
        ((F.max(residual_gw) - F.min(residual_gw)) / num_bins).alias("width"),
    )
    bin_position = try_divide(residual_gw - col("low") - FLOAT_TOLERANCE, "width")
    bin_number = ceil(least(greatest(bin_position, lit(1.0)), lit(num_bins))).cast(
        "int"
    )
    return (
        salted_join(residual_df, zone_ranges, ["zone"])
        .groupBy("zone", bin_number.alias("bin_no"))
        .agg(
            count("*").alias("intervals"),
            median(residual_gw).alias("median_residual_gw"),
            median("price").alias("median_price"),
        )
    )
