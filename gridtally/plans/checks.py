"""Queries that run the data quality checks, individually or as a suite."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridtally.functions.columns import unpivot_cases
from gridtally.functions.market_time import interval_deadline
from gridtally.jobs.marts import MartInputs
from gridtally.jobs.outputs import OutputStore
from gridtally.names import DAY, DEADLINE, SERIES, TIME
from gridtally.operators import checks, verdicts
from gridtally.operators.intervals import (
    forecast_times,
    spine_join,
    build_intervals_with_hours,
)
from gridtally.operators.weather import weather_columns
from gridtally.plans import settlement
from gridtally.settings import Horizon, Settings
from gridtally.sources.inputs import read_table
from gridtally.sources.scratch import materialize


def check_leakage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check that no weather forecast in the mart was issued after the deadline, at either horizon.

    The published `leakage` table also lists the leaking columns with their counts.
    """
    deadlines = {
        horizon.value: {
            DEADLINE: interval_deadline(col(TIME), col(DAY), Settings(horizon=horizon))
        }
        for horizon in Horizon
    }
    mart = (
        MartInputs.logs_only(spark, data_dir)
        .mart()
        .drop(DEADLINE)
        .select("*", unpivot_cases("horizon", deadlines))
    )
    return (
        OutputStore(spark, output_dir)
        .publish("leakage", checks.check_leakage(mart, [*SERIES, "horizon"]))
        .drop("leaks")
    )


def check_day_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every delivery day spans 23, 24 or 25 hours, and report those that don't."""
    return checks.check_day_length(
        forecast_times(read_table(spark, data_dir, "market_log"))
    )


def check_unique_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the mart has no duplicate intervals within a series."""
    return checks.check_unique_intervals(MartInputs.logs_only(spark, data_dir).mart())


def check_comparable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each series' forecast and outturn describe the same fleet."""
    return checks.check_comparable(
        spine_join(read_table(spark, data_dir, "market_log"))
    )


def check_pricing_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each series settles under single or dual imbalance pricing."""
    return checks.check_pricing_regime(
        spine_join(read_table(spark, data_dir, "market_log"))
    )


def check_well_posed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the cost metric is well posed: no trivial schedule may beat perfect foresight."""
    return checks.check_well_posed(
        build_intervals_with_hours(read_table(spark, data_dir, "market_log"))
    )


def check_sites_in_zone(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check that weather sites are near their zone's centroid, and publish the outliers as `stray_sites`."""
    OutputStore(spark, output_dir).publish("stray_sites", stray_sites(spark, data_dir))
    sites = read_table(spark, data_dir, "weather_sites")
    zones = read_table(spark, data_dir, "bidding_zones")
    return checks.check_sites_in_zone(sites, zones).drop("strays")


def stray_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather sites that are too far from their zone's centroid, with their distances."""
    sites = read_table(spark, data_dir, "weather_sites")
    zones = read_table(spark, data_dir, "bidding_zones")
    return checks.site_distances(sites, zones).filter("stray").drop("stray")


def check_no_trivial_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the zero schedule costs more than every real schedule."""
    return checks.check_no_trivial_winner(
        settlement.schedule_scoreboard(spark, data_dir)
    )


def check_suite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the results of all seven checks for every series in the mart, and flag the blocked series."""
    inputs = MartInputs.read(spark, data_dir)
    mart = materialize(inputs.mart().drop(*weather_columns()), "mart")
    check_results = verdicts.check_suite(
        mart, inputs.sites, read_table(spark, data_dir, "bidding_zones")
    )
    return (
        OutputStore(spark, output_dir).publish("checks", check_results).drop("message")
    )
