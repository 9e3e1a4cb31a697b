"""Queries that describe each zone's market: prices, load, generation, flows and outages."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridtally.jobs.markets import explore_markets, scan_markets, screen_targets
from gridtally.operators import (
    coverage,
    flows,
    generation,
    intervals,
    load,
    outages,
    prices,
)
from gridtally.settings import DayRange
from gridtally.sources.inputs import read_table
from gridtally.sources.scratch import materialize, create_scratch_folder


def market_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure imbalance price asymmetry per zone to show where a cost-aware schedule can reduce costs."""
    return scan_markets(spark, data_dir)


def target_screening(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Identify the series whose forecast error can be priced reliably, with an exclusion reason for the rest."""
    return screen_targets(
        spark, data_dir, output_dir or create_scratch_folder(spark, "outputs")
    )


def market_overview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all market tables and return summary metrics for each listed zone."""
    return explore_markets(
        spark, data_dir, output_dir or create_scratch_folder(spark, "outputs")
    )


def market_window_review(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    zones: Sequence[str] | None = None,
    days: DayRange = DayRange(date(2025, 4, 7), date(2025, 4, 13)),
) -> DataFrame:
    """Publish the market tables for a date range (one week by default) and return summary metrics per selected zone."""
    return explore_markets(
        spark,
        data_dir,
        output_dir or create_scratch_folder(spark, "outputs"),
        zones=zones,
        days=days,
    )


def price_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the latest day-ahead, long and short prices into one row per zone and timestamp."""
    return intervals.price_pivot(read_table(spark, data_dir, "market_log"))


def monthly_tau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute imbalance price asymmetry per zone and month."""
    return prices.monthly_tau(read_table(spark, data_dir, "market_log"))


def spread_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's mean price spread and how often the long imbalance price exceeds the day-ahead price."""
    return prices.spread_profile(read_table(spark, data_dir, "market_log"))


def spread_cap_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and 0.99 quantile of absolute price spreads, per zone and overall."""
    return prices.spread_cap_approx(read_table(spark, data_dir, "market_log"))


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's mean, minimum and maximum day-ahead price and its share of negative prices."""
    return prices.price_summary(read_table(spark, data_dir, "market_log"))


def hourly_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact day-ahead price quartiles per zone and local hour."""
    return prices.hourly_price_profile(read_table(spark, data_dir, "market_log"))


def hourly_price_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate day-ahead price quartiles for each local hour, per zone and overall."""
    return prices.hourly_price_profile_approx(read_table(spark, data_dir, "market_log"))


def imbalance_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imbalance and day-ahead price ranges, falling back to another zone if a zone has no imbalance prices."""
    ranges = materialize(
        prices.price_ranges(read_table(spark, data_dir, "market_log")), "ranges"
    )
    return prices.imbalance_price_range(
        ranges, read_table(spark, data_dir, "bidding_zones")
    )


def coverage_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which datasets contain data for each listed zone."""
    return coverage.coverage_matrix(
        {name: read_table(spark, data_dir, name) for name in coverage.COVERAGE_TABLES}
    )


def load_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAPE and bias of each zone's day-ahead total load forecast."""
    return load.load_forecast_error(read_table(spark, data_dir, "load_readings"))


def residual_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute residual load (load minus wind and solar generation), joined with the day-ahead price."""
    return load.residual_load(
        read_table(spark, data_dir, "market_log"),
        read_table(spark, data_dir, "load_readings"),
    )


def residual_price_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between day-ahead price and residual load per zone."""
    return load.residual_price_corr(residual_load(spark, data_dir))


def merit_order_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's median day-ahead price in twelve equal-width residual load bins."""
    return load.merit_order_curve(
        materialize(residual_load(spark, data_dir), "residual-load")
    )


def technology_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAE and bias of the published solar, onshore wind and offshore wind forecasts."""
    return generation.technology_forecast_error(
        read_table(spark, data_dir, "market_log")
    )


def generation_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each zone's technologies by mean net output."""
    return generation.generation_means(read_table(spark, data_dir, "market_log"))


def generation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return generation over time for each zone's top seven technologies, grouping the rest as 'Other'."""
    return generation.generation_mix(
        read_table(spark, data_dir, "market_log"), generation_means(spark, data_dir)
    )


def capacity_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean output divided by installed capacity for each technology above the minimum capacity."""
    return generation.capacity_factor(
        generation_means(spark, data_dir),
        read_table(spark, data_dir, "installed_capacity"),
    )


def net_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exports minus imports per zone, border and timestamp."""
    return flows.net_flows(
        flows.exclude_total_rows(read_table(spark, data_dir, "border_flows"))
    )


def border_flow_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean net export per zone and border."""
    return flows.border_flow_means(read_table(spark, data_dir, "border_flows"))


def net_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's net export over time, with a running count of sign changes."""
    return flows.sign_flips(
        flows.net_position(read_table(spark, data_dir, "border_flows"))
    )


def outage_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise outage notices by adding an outage kind label and the numeric lost capacity."""
    return outages.normalise_outages(read_table(spark, data_dir, "outage_notices"))


def outage_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lost capacity by zone, plant type and outage kind."""
    return outages.outage_by_type(read_table(spark, data_dir, "outage_notices"))


def outage_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lost capacity over time per zone and plant type, counting each unit once."""
    return outages.outage_timeline(read_table(spark, data_dir, "outage_notices"))


def largest_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twelve outage notices by lost capacity in each zone."""
    return outages.largest_outages(read_table(spark, data_dir, "outage_notices"))
