"""Queries for fleet weather, the point-in-time mart and the features built on it."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridtally.functions.market_time import hours_between
from gridtally.jobs.marts import MartInputs, publish_mart, publish_mart_as_of
from gridtally.jobs.outputs import OutputStore
from gridtally.names import (
    DEADLINE,
    INTERVAL,
    ISSUED,
    PRICES,
    RETRIEVED,
    TIME,
    WIND_SPEED,
)
from gridtally.operators import error_drivers, features, mart, weather
from gridtally.operators.intervals import (
    day_index,
    forecast_times,
    spine_join,
    with_interval_hours,
)
from gridtally.settings import DAY_AHEAD, DEFAULT_SETTINGS, Settings
from gridtally.sources.inputs import read_table
from gridtally.sources.scratch import materialize, create_scratch_folder


def weather_freshest_legal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest weather run issued by the day-ahead deadline for each hour, across all retrievals."""
    latest_runs = weather.select_latest_eligible_runs(
        read_table(spark, data_dir, "weather_log"),
        weather.FORECAST_KEY,
        RETRIEVED,
        DAY_AHEAD,
    )
    headroom = hours_between(col(ISSUED), col(DEADLINE)).alias("headroom_hours")
    return latest_runs.select(
        "zone",
        "site",
        "model",
        "variable",
        TIME,
        "value",
        "lead_days",
        ISSUED,
        RETRIEVED,
        DEADLINE,
        headroom,
    )


def weather_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly fleet weather per zone, including the spread between weather models."""
    return weather.model_consensus(read_table(spark, data_dir, "weather_log"))


def weather_site_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly wind speed at each zone's sites and its spread across sites."""
    return weather.site_profile(
        read_table(spark, data_dir, "weather_log"),
        read_table(spark, data_dir, "weather_sites"),
    )


def forecast_error_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the mart of forecasts, actual generation, prices and weather for every interval."""
    return publish_mart(
        MartInputs.read(spark, data_dir), OutputStore(spark, output_dir)
    )


def forecast_error_mart_day_ahead(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the mart using the day-ahead deadline, a single evening cutoff for the whole delivery day."""
    return publish_mart(
        MartInputs.read(spark, data_dir), OutputStore(spark, output_dir), DAY_AHEAD
    )


def forecast_error_mart_as_of(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = datetime(2025, 3, 1, 12),
) -> DataFrame:
    """Publish a point-in-time snapshot of the mart using only data retrieved by `as_of`."""
    return publish_mart_as_of(
        spark, data_dir, output_dir or create_scratch_folder(spark, "outputs"), as_of
    )


def zone_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which zones are excluded from the mart and whether they lack actual generation or weather data."""
    return mart.zone_inputs(
        read_table(spark, data_dir, "market_log"),
        read_table(spark, data_dir, "weather_log"),
    )


def mart_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the row count, time range and coverage of each series in the mart."""
    return mart.mart_summary(MartInputs.logs_only(spark, data_dir).mart())


def forecast_error_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error and cost by quintile of ramp, model spread, recent error, price spread and error size."""
    inputs = MartInputs.logs_only(spark, data_dir)
    valid_zones = mart.zone_inputs(inputs.market, inputs.weather).filter("NOT refused")
    wind_inputs = replace(
        inputs, weather=inputs.weather.filter(col("variable") == WIND_SPEED)
    )
    mart_df = with_interval_hours(
        wind_inputs.mart(zones=valid_zones), day_index(forecast_times(inputs.market))
    )
    return error_drivers.error_by_band(
        materialize(error_drivers.driver_values(mart_df), "error-drivers")
    )


def physics_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build power curve features (wind speed as a fraction of turbine output) and cyclical time features."""
    features_df = features.calendar_features(
        features.physics_features(MartInputs.read(spark, data_dir).mart())
    )
    return features_df.select(
        *INTERVAL, *features.physics_columns(), *features.CALENDAR_COLUMNS
    )


def shape_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build forecast shape features for each interval: lags, leads, a centred rolling mean and the ramp."""
    features_df = features.shape_features(
        features.physics_features(MartInputs.logs_only(spark, data_dir).mart())
    )
    return features_df.select(*INTERVAL, *features.shape_columns())


def outturn_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build features from the recent actuals and forecast errors published by each interval's intraday deadline."""
    features_df = features.outturn_features(
        spine_join(read_table(spark, data_dir, "market_log")), settings
    )
    return features_df.select(*INTERVAL, *features.outturn_columns(settings))


def feature_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the target and the 57 features available one hour before delivery."""
    matrix = features.feature_matrix(
        MartInputs.read(spark, data_dir).mart(settings), settings
    )
    return matrix.drop(DEADLINE, *PRICES, "inputs")


def feature_matrix_day_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target and the 44 features available the evening before delivery."""
    return feature_matrix(spark, data_dir, DAY_AHEAD)
