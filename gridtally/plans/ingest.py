"""Queries that parse raw API responses and ingest them into the data lake."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridtally.jobs import ingest
from gridtally.jobs.outputs import OutputStore
from gridtally.names import (
    DAY,
    DAY_AHEAD_PRICE,
    DEADLINE,
    FORECAST,
    GENERATION,
    IMBALANCE_PRICE,
    ISSUED,
    RETRIEVED,
    TIME,
)
from gridtally.operators import market_payloads, weather_payloads
from gridtally.operators.coverage import lake_inventory
from gridtally.settings import DEFAULT_SETTINGS, Settings
from gridtally.sources.inputs import read_table
from gridtally.sources.lake import MARKET, WEATHER, LogTable
from gridtally.sources.scratch import materialize, create_scratch_folder

LANDED_MARKET_COLUMNS = ("zone", "variable", TIME, RETRIEVED, "value", DAY)
LANDED_WEATHER_COLUMNS = (
    *("site", "model", "variable", TIME, RETRIEVED),
    *("zone", "value", "lead_days", "weight", DAY, ISSUED, DEADLINE),
)


def _ingest_dataset(
    spark: SparkSession, data_dir: str, dataset: str, lake_dir: str | None
) -> DataFrame:
    lake_dir = lake_dir or create_scratch_folder(spark, "lake")
    ingest.land_market(
        read_table(spark, data_dir, "market_responses").filter(
            col("dataset") == dataset
        ),
        lake_dir,
    )
    return (
        LogTable(spark, lake_dir, MARKET)
        .scan(datasets=[dataset], optional=True)
        .select(*LANDED_MARKET_COLUMNS)
    )


def _load_responses_with_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = weather_payloads.parse_weather_responses(
        read_table(spark, data_dir, "weather_responses")
    )
    return weather_payloads.attach_sites(
        parsed, read_table(spark, data_dir, "weather_sites")
    )


def ingest_forecast(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest the published wind and solar forecasts in long format with UTC timestamps."""
    return _ingest_dataset(spark, data_dir, FORECAST, lake_dir)


def ingest_generation(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest metered generation per technology, net of consumption."""
    return _ingest_dataset(spark, data_dir, GENERATION, lake_dir)


def ingest_imbalance_price(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest every imbalance price series that a zone publishes."""
    return _ingest_dataset(spark, data_dir, IMBALANCE_PRICE, lake_dir)


def ingest_day_ahead_price(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest the day-ahead auction price, regardless of its source column name."""
    return _ingest_dataset(spark, data_dir, DAY_AHEAD_PRICE, lake_dir)


def ingest_weather(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Ingest the latest weather run issued by the deadline for each hour."""
    lake_dir = lake_dir or create_scratch_folder(spark, "lake")
    responses = read_table(spark, data_dir, "weather_responses")
    sites = read_table(spark, data_dir, "weather_sites")
    ingest.land_weather(responses, sites, lake_dir, settings=settings)
    return (
        LogTable(spark, lake_dir, WEATHER)
        .scan(optional=True)
        .select(*LANDED_WEATHER_COLUMNS)
    )


def backfill_raw(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Backfill all market and weather responses and return ingestion counts per dataset, zone and delivery date."""
    return ingest.backfill(
        spark, data_dir, lake_dir or create_scratch_folder(spark, "lake")
    )


def lake_store_and_scan(
    spark: SparkSession, data_dir: str, split_at: datetime = datetime(2025, 3, 1)
) -> DataFrame:
    """Import the market log into a lake in two batches and return an inventory of each zone's datasets."""
    history = read_table(spark, data_dir, "market_log")
    lake = LogTable(spark, create_scratch_folder(spark, "lake"), MARKET)
    ingest.import_history(history, lake, retrieved_before=split_at)
    ingest.import_history(history, lake, retrieved_from=split_at)
    return lake_inventory(lake.scan(optional=True))


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publication status and ingestion counts for each market request."""
    return market_payloads.ingest_summary(
        read_table(spark, data_dir, "market_responses")
    )


def market_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market responses that failed, are empty or contain malformed lines, with the rejection reason."""
    parsed = market_payloads.parse_responses(
        read_table(spark, data_dir, "market_responses")
    )
    return market_payloads.market_rejects(parsed)


def weather_decode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode weather responses into long-format forecasts and publish rejected responses with the reason."""
    parsed = materialize(
        weather_payloads.parse_weather_responses(
            read_table(spark, data_dir, "weather_responses")
        ),
        "answers",
    )
    OutputStore(spark, output_dir).publish(
        "weather_rejects", weather_payloads.weather_rejects(parsed)
    )
    forecasts = weather_payloads.weather_decode(parsed)
    return forecasts.select(
        "response_id",
        "model",
        "variable",
        "lead_days",
        TIME,
        "site",
        "value",
        RETRIEVED,
    )


def weather_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather responses that cannot be decoded or match no known site, with the rejection reason."""
    return weather_payloads.weather_rejects(_load_responses_with_sites(spark, data_dir))


def weather_lead_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise which forecast lead times meet the deadline, and their minimum headroom, per zone and horizon."""
    return weather_payloads.lead_summary(
        weather_payloads.candidate_runs(_load_responses_with_sites(spark, data_dir))
    )
