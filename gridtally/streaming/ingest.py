"""Streaming ingestion of responses, using the same transformations and storage layout as a backfill.

Zones listed in `timezones_df` are ingested in their local time zone. That table is read once, when the stream starts.
"""

from pyspark.sql import DataFrame, SparkSession

from gridtally.jobs.ingest import land_market, land_weather, filter_weather_responses
from gridtally.jobs.local_markets import local_markets
from gridtally.settings import DEFAULT_SETTINGS, Settings
from gridtally.streaming.arrivals import Arrivals


def ingest_market(
    spark: SparkSession,
    arrivals: Arrivals,
    lake_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    timezones_df: DataFrame | None = None,
) -> None:
    """Ingest a stream of market responses. Chunks of a request may arrive in different runs or be duplicated."""
    markets = local_markets(timezones_df, settings)

    def process_batch(batch_df: DataFrame) -> None:
        for market_settings, zones in markets:
            land_market(zones.keep(batch_df), lake_dir, settings=market_settings)

    arrivals.process(spark, "market_responses", process_batch)


def ingest_weather(
    spark: SparkSession,
    arrivals: Arrivals,
    sites_df: DataFrame,
    lake_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    timezones_df: DataFrame | None = None,
) -> None:
    """Ingest a stream of weather responses. Rejected responses and batches of late model runs don't fail the stream."""
    markets = local_markets(timezones_df, settings)

    def process_batch(batch_df: DataFrame) -> None:
        for market_settings, zones in markets:
            filtered_df = filter_weather_responses(zones, batch_df, sites_df)
            land_weather(
                filtered_df,
                sites_df,
                lake_dir,
                settings=market_settings,
                require_legal=False,
            )

    arrivals.process(spark, "weather_responses", process_batch)
