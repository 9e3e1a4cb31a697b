"""Cross-zone analysis jobs: screening for gains from cost-aware scheduling, and market profiling."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from gridtally.functions.columns import isin_filter
from gridtally.functions.market_time import overlaps_day_range, day_bounds, in_day_range
from gridtally.jobs.local_markets import local_markets, per_market
from gridtally.jobs.outputs import OutputStore
from gridtally.names import DAY, TIME
from gridtally.operators import (
    coverage,
    flows,
    generation,
    load,
    outages,
    prices,
    screening,
)
from gridtally.operators.joins import union_feeds
from gridtally.settings import ALL_DAYS, DEFAULT_SETTINGS, DayRange, Settings
from gridtally.sources.inputs import read_table
from gridtally.sources.lake import MARKET, LogTable


def scan_markets(
    spark: SparkSession,
    lake_dir: str,
    zones: Sequence[str] | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Compute the pricing asymmetry for the given zones and days. Defaults to all zones in the lake."""
    log = LogTable(spark, lake_dir, MARKET)
    zones_df = (
        log.scan().select("zone")
        if zones is None
        else spark.createDataFrame(zip(zones), "zone string")
    )
    return prices.market_scan(log.scan(zones=zones, days=days), zones_df.distinct())


def screen_targets(
    spark: SparkSession,
    lake_dir: str,
    output_dir: str,
    zones: Sequence[str] | None = None,
    days: DayRange = ALL_DAYS,
    settings: Settings = DEFAULT_SETTINGS,
    timezones: DataFrame | None = None,
) -> DataFrame:
    """Publish and return `target_screening`: whether each forecast series is suitable for modelling and, if not, why.

    The suitable series are also published as `target_shortlist`, which `Selection.from_table` can use to select
    the series for a downstream job. No weather data is needed. A rerun overwrites both tables.
    """
    log = LogTable(spark, lake_dir, MARKET).scan(zones=zones, days=days)
    outputs = OutputStore(spark, output_dir)
    markets = local_markets(timezones, settings)
    screened = outputs.publish(
        "target_screening", per_market(markets, screening.screen_series, log)
    )
    outputs.publish(
        "target_shortlist",
        screened.filter(col("status") == screening.SUITABLE).drop("status"),
    )
    return screened


def _summarize_zones(
    bidding_zones: DataFrame, notices: DataFrame, published: dict[str, DataFrame]
) -> DataFrame:
    def aggregate_by_zone(table_name: str, agg_expr: Column, alias: str) -> DataFrame:
        return published[table_name].groupBy("zone").agg(agg_expr.alias(alias))

    summary = bidding_zones.select("zone")
    for metric_df in (
        coverage.coverage_share(published["coverage_matrix"]),
        published["price_summary"].select("zone", "mean_price"),
        published["load_forecast_error"].select(
            "zone", col("mape_pct").alias("load_mape_pct")
        ),
        aggregate_by_zone("generation_means", F.max("mean_total_gw"), "mean_total_gw"),
        aggregate_by_zone("net_position", count_if("flipped"), "sign_flips"),
        notices.groupBy("zone").agg(count("*").alias("notices")),
        load.residual_price_corr(published["residual_load"]),
    ):
        summary = summary.join(metric_df, "zone", "left")
    return summary.fillna(0, ["sign_flips", "notices", "aligned_intervals"])


def read_market_tables(
    spark: SparkSession,
    input_dir: str,
    zones: Sequence[str] | None = None,
    days: DayRange = ALL_DAYS,
    settings: Settings = DEFAULT_SETTINGS,
) -> dict[str, DataFrame]:
    """Read the inputs of `explore_markets`, filtered by zone and day. All filters are pushed down to the scans.

    Keeps the values valid on those days, the responses that requested any of them, the outages that overlap
    them, and the capacity snapshots for their years.
    """
    tables = {
        name: read_table(
            spark, input_dir, name, optional=name != "bidding_zones"
        ).filter(isin_filter("zone", zones))
        for name in coverage.COVERAGE_TABLES
    }
    if days == ALL_DAYS:
        return tables

    def valid_time_in_range(day_range: DayRange) -> Column:
        lower_bound, upper_bound = day_bounds(day_range, settings.timezone)
        return (col(TIME) >= lower_bound) & (col(TIME) < upper_bound)

    start, end = day_bounds(days, settings.timezone)
    years = DayRange(
        days.first and date(days.first.year, 1, 1),
        days.last and date(days.last.year, 12, 31),
    )
    date_filters = {
        "market_log": in_day_range(col(DAY), days),
        "weather_log": in_day_range(col(DAY), days),
        "market_responses": overlaps_day_range(days),
        "load_readings": valid_time_in_range(days),
        "border_flows": valid_time_in_range(days),
        "installed_capacity": valid_time_in_range(years),
        "outage_notices": (col("start_utc") < end)
        & (col("end_utc").isNull() | (col("end_utc") > start)),
    }
    return tables | {
        name: tables[name].filter(condition) for name, condition in date_filters.items()
    }


def explore_markets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    zones: Sequence[str] | None = None,
    days: DayRange = ALL_DAYS,
    timezones: DataFrame | None = None,
) -> DataFrame:
    """Publish the market tables for the given zones and days (default: all), and return a summary per bidding zone.

    Only `bidding_zones` is required. Any other missing input shows as 'empty' in the coverage matrix.
    Zones listed in `timezones` use their local time zone for days and hours.
    """
    markets = local_markets(timezones, settings)
    market_inputs = [
        (selection, read_market_tables(spark, input_dir, zones, days, local_settings))
        for local_settings, selection in markets
    ]
    tables = {
        name: union_feeds(selection.keep(dfs[name]) for selection, dfs in market_inputs)
        for name in coverage.COVERAGE_TABLES
    }
    log = tables["market_log"]
    bidding_zones = tables["bidding_zones"]
    notices = tables["outage_notices"]
    outputs = OutputStore(spark, output_dir)
    published = outputs.publish_all(
        {
            "coverage_matrix": coverage.coverage_matrix(tables),
            "price_summary": prices.price_summary(log),
            "hourly_price_profile": per_market(
                markets, prices.hourly_price_profile, log
            ),
            "price_ranges": prices.price_ranges(log),
            "load_forecast_error": load.load_forecast_error(tables["load_readings"]),
            "residual_load": per_market(
                markets, load.residual_load, log, tables["load_readings"]
            ),
            "generation_means": generation.generation_means(log),
            "technology_forecast_error": generation.technology_forecast_error(log),
            "border_flow_means": flows.border_flow_means(tables["border_flows"]),
            "net_position": flows.sign_flips(
                flows.net_position(tables["border_flows"])
            ),
            "outage_by_type": outages.outage_by_type(notices),
            "largest_outages": outages.largest_outages(notices),
        }
    )
    means = published["generation_means"]
    derived = {
        "imbalance_price_range": prices.imbalance_price_range(
            published["price_ranges"], bidding_zones
        ),
        "generation_mix": generation.generation_mix(log, means),
        "capacity_factor": generation.capacity_factor(
            means, tables["installed_capacity"]
        ),
        "merit_order_curve": load.merit_order_curve(published["residual_load"]),
        "market_overview": _summarize_zones(bidding_zones, notices, published),
    }
    return outputs.publish_all(derived)["market_overview"]
