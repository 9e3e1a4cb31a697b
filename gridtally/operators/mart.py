"""Build the point-in-time mart: one row per market interval with forecast, actuals, prices and weather.

Each weather variable includes the latest issue time of its inputs, and each row includes its deadline,
so that a downstream check can verify that no feature leaks future data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, least, lit

from gridtally.functions.market_time import hour_start, interval_deadline, start_of_day
from gridtally.names import (
    DAY,
    DEADLINE,
    FORECAST,
    GENERATION,
    INTERVAL,
    PRICES,
    SERIES,
    TIME,
    WIND_SPEED,
)
from gridtally.operators.day_rows import START
from gridtally.operators.intervals import spine_join, drop_actuals_without_forecast
from gridtally.operators.joins import salted_join
from gridtally.operators.revisions import is_series
from gridtally.operators.weather import (
    hourly_weather,
    latest_forecasts,
    filter_issued_by_deadline,
    weather_columns,
)
from gridtally.operators.zone_parts import (
    estimate_partition_count,
    get_zone_partition_count,
)
from gridtally.settings import DEFAULT_SETTINGS, Horizon, Settings


def zone_inputs(market: DataFrame, weather: DataFrame) -> DataFrame:
    """Count the days of each input per zone with a forecast. Zones missing actuals or weather are flagged `refused`."""
    # Deduplicate each log in the stage that scans it. Applying the union first would copy every row.
    market_days = (
        market.filter(col("dataset").isin(FORECAST, GENERATION))
        .select("zone", DAY, "dataset")
        .distinct()
    )
    input_days = market_days.unionByName(
        weather.select("zone", DAY).distinct().withColumn("dataset", lit("weather"))
    )
    day_counts = input_days.groupBy("zone").agg(
        count_if(is_series(FORECAST)).alias("forecast_days"),
        count_if(is_series(GENERATION)).alias("outturn_days"),
        count_if(is_series("weather")).alias("weather_days"),
    )
    return day_counts.filter("forecast_days > 0").withColumn(
        "refused", least("outturn_days", "weather_days") == 0
    )


def join_hourly_weather(intervals: DataFrame, hourly_df: DataFrame) -> DataFrame:
    """Left-join each interval to the `hourly_weather` row for its hour. Missing hours are not forward-filled.

    The hour is matched with a range predicate, leaving zone and day as the join keys so the weather is not reshuffled.
    Weather partitioned with `repartition_by_zone` needs no shuffle either way, so it uses an equi-join on zone and hour.
    """
    weather = hourly_df.withColumnsRenamed({"zone": "_zone", TIME: "_hour"})
    same_day = (col("zone") == col("_zone")) & (
        start_of_day(col(TIME).cast("date")) == col(START)
    )
    same_hour = col("hour_utc").between(col("_hour"), col("_hour"))
    join_condition = same_day & same_hour
    if get_zone_partition_count(hourly_df):
        join_condition = (col("zone") == col("_zone")) & (
            col("hour_utc") == col("_hour")
        )
        weather = weather.hint("shuffle_hash")
    intervals_with_hour = intervals.withColumn("hour_utc", hour_start(col(TIME)))
    return intervals_with_hour.join(weather, join_condition, "left").drop(
        "_zone", "_hour", START
    )


def mart_weather(
    weather: DataFrame, sites: DataFrame, settings: Settings, num_partitions: int
) -> DataFrame:
    """Compute `hourly_weather` from the forecast runs that are eligible under `settings`."""
    if settings.horizon is Horizon.DAY_AHEAD:
        weather = filter_issued_by_deadline(weather, settings)
    if settings.latest_weather_only:
        weather = latest_forecasts(weather)
    return hourly_weather(weather, sites, settings, num_partitions)


def point_in_time_mart(
    market: DataFrame,
    weather: DataFrame,
    sites: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    zones: DataFrame | None = None,
    hourly_df: DataFrame | None = None,
) -> DataFrame:
    """Build the mart for `zones`, defaulting to all zones that `zone_inputs` does not flag as `refused`.

    Missing prices are null. The weather log is filtered by the intraday deadline at ingestion and used
    as is; the day-ahead horizon first drops runs issued after its earlier deadline. Rows are joined
    within their zone's partition, so wide rows are never shuffled. To reuse the same weather across
    marts, pass the result of `mart_weather` as `hourly_df`.
    """
    if zones is None:
        zones = zone_inputs(market, weather).filter("NOT refused")
    if hourly_df is None:
        hourly_df = mart_weather(
            weather, sites, settings, estimate_partition_count(market, weather)
        )
    spine = spine_join(
        drop_actuals_without_forecast(market), parts=get_zone_partition_count(hourly_df)
    )
    return join_hourly_weather(
        salted_join(spine, zones.select("zone"), ["zone"]), hourly_df
    ).select(
        *INTERVAL,
        DAY,
        interval_deadline(col(TIME), col(DAY), settings).alias(DEADLINE),
        "tso_forecast_mw",
        "actual_mw",
        "tso_error_mw",
        *PRICES,
        *weather_columns(settings),
        *[f"{variable}_issued" for variable in settings.weather_variables],
        lit(max(settings.weather_leads)).alias("weather_lead_days"),
    )


def mart_summary(mart: DataFrame) -> DataFrame:
    """Summarize each series: row count, time range, coverage, and mean standard deviation across weather models and sites."""
    return mart.groupBy(*SERIES).agg(
        count("*").alias("intervals"),
        F.min(TIME).alias("first_time_utc"),
        F.max(TIME).alias("last_time_utc"),
        count("actual_mw").alias("intervals_with_actual"),
        count(f"{WIND_SPEED}_v").alias("intervals_with_weather"),
        avg(f"{WIND_SPEED}_model_sd").alias("mean_model_sd"),
        avg("ws_site_sd").alias("mean_site_sd"),
    )
