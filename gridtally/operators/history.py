"""Incremental index of each series' history, so that a daily run reads only the days it needs.

`history_days` has one row per series and forecast day. Once a day is *counted*, its row holds the feature
statistics needed for planning. The count is invalidated when log rows arrive for that day or close enough to
affect its features, or when the `basis` (a hash of settings and sites) changes. The day is recounted once it
falls in a new day's training window. Until then, `intervals` is a lower bound.
"""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bit_xor,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    last,
    lit,
    struct,
    when,
    xxhash64,
)

from gridtally.functions.market_time import (
    delivery_date,
    delivery_window,
    interval_literal,
    epoch_seconds,
    hour_start,
    interval_deadline,
)
from gridtally.names import (
    DAY,
    DEADLINE,
    FORECAST,
    GENERATION,
    SERIES,
    SERIES_DAY,
    TIME,
)
from gridtally.operators.features import outturn_columns
from gridtally.operators.revisions import is_series
from gridtally.operators.walk_forward import feature_days, is_new_day
from gridtally.settings import Horizon, Settings

INDEX_COLUMNS = {
    "zone": "string",
    "technology": "string",
    DAY: "date",
    "intervals": "bigint",
    "basis": "bigint",
}
COUNT_COLUMNS = {
    DEADLINE: "timestamp_ntz",
    "predictable": "boolean",
    "times": "array<timestamp_ntz>",
}
FEED_COLUMNS = {"zone": "string", "dataset": "string"}

# A zone is included in the mart once it has received data from both of these feeds.
_REQUIRED_FEEDS = (GENERATION, "weather")
# Settings that determine a row's deadline and whether it is complete.
_BASIS_SETTINGS = (
    "timezone",
    "horizon",
    "day_ahead_deadline",
    "intraday_lead",
    "weather_variables",
    "profiled_sites",
    "latest_weather_only",
    "circular_wind_direction",
    "neighbour_steps",
    "outturn_lag_hours",
)


class WindowExtent(NamedTuple):
    """The extent of a feature window in one direction, in `rows` (regardless of time gaps) and in `seconds`."""

    rows: int
    seconds: int


def feature_window_extents(settings: Settings) -> tuple[WindowExtent, WindowExtent]:
    """Return the lookback and lookahead extents of a complete row's features."""
    lag_hours = set(settings.outturn_lag_hours) if outturn_columns(settings) else set()
    rows_back = -min([-1, *settings.neighbour_steps])
    rows_ahead = max([1, *settings.neighbour_steps])
    # A complete row has a row at every time lag, so with enough time lags the time extent also covers the row lags.
    lookback = WindowExtent(
        rows_back if len(lag_hours) < rows_back else 0, 3600 * max(lag_hours, default=0)
    )
    return lookback, WindowExtent(
        rows_ahead if settings.horizon is Horizon.INTRADAY else 0, 0
    )


def arrived_days(
    market: DataFrame, weather: DataFrame, settings: Settings
) -> DataFrame:
    """Return the zones, days and datasets affected by new log rows, with the technology for new forecasts.

    `correction` flags rows that replaced stored rows. A row with a null value gets a null dataset.
    """
    dataset = when(col("value").isNotNull(), col("dataset")).alias("dataset")
    technology = when(is_series(FORECAST), col("variable")).alias("technology")
    # If market time has a half-hour UTC offset, a day's last weather hour extends into the next day.
    last_covered_day = delivery_date(
        F.max(TIME) + interval_literal(timedelta(minutes=59)), settings.timezone
    )
    covered_days = weather.groupBy("zone", DAY).agg(
        explode(array(DAY, last_covered_day)).alias("covered")
    )
    weather_days = covered_days.select(
        "zone", "covered", lit("weather"), lit(None), lit(False)
    )
    return (
        market.select("zone", DAY, dataset, technology, "correction")
        .union(weather_days)
        .distinct()
    )


def zone_feeds(stored_feeds: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return the required feeds that each zone has received so far."""
    return stored_feeds.union(
        arrivals.filter(col("dataset").isin(*_REQUIRED_FEEDS)).select(*FEED_COLUMNS)
    ).distinct()


def get_eligible_zones(
    feeds: DataFrame, sites: DataFrame, settings: Settings
) -> DataFrame:
    """Return the zones that have all required feeds, with the `current_basis` hash used to count their days."""
    profiled_sites = sites.filter(col("site_index") < settings.profiled_sites)
    site_hashes = profiled_sites.groupBy("zone").agg(
        bit_xor(xxhash64("site", "site_index")).alias("profile")
    )
    eligible_zones = (
        feeds.groupBy("zone").count().filter(col("count") == len(_REQUIRED_FEEDS))
    )
    settings_key = lit(
        " ".join(str(getattr(settings, name)) for name in _BASIS_SETTINGS)
    )
    return eligible_zones.join(site_hashes, "zone", "left").select(
        "zone", xxhash64("profile", settings_key).alias("current_basis")
    )


def merge_new_days(
    stored_days: DataFrame, arrivals: DataFrame, settings: Settings
) -> DataFrame:
    """Merge new forecast days into the `history_days` index, flagging days the arrivals may affect as `stale`."""
    forecast_days = (
        arrivals.filter(is_series(FORECAST))
        .select(*SERIES_DAY, lit(1).alias("at_least"))
        .distinct()
    )
    affected_days = arrivals.groupBy("zone", DAY).agg(
        F.max("correction").alias("corrected")
    )
    days = (
        stored_days.select(*INDEX_COLUMNS)
        .join(forecast_days, list(SERIES_DAY), "full")
        .join(affected_days, ["zone", DAY], "left")
    )
    # Only a correction can reduce the interval count.
    days = days.withColumn(
        "intervals",
        when(col("corrected"), 0).otherwise(greatest("intervals", "at_least")),
    )
    lookback, lookahead = feature_window_extents(settings)
    days = _propagate_flag(
        days,
        "stale",
        col("corrected").isNotNull(),
        settings,
        back=lookahead,
        ahead=lookback,
    )
    return days.withColumn("basis", when(~col("stale"), col("basis"))).select(
        *INDEX_COLUMNS, "stale"
    )


def flag_days_to_process(
    days: DataFrame, zones: DataFrame, progress: DataFrame, settings: Settings
) -> DataFrame:
    """Flag days as `new`, `in_window` (in a new day's training window) and `to_count` (new, or in window and uncounted).

    Only `chosen` days can be new. `zones` is the result of `get_eligible_zones`, and `progress` holds the
    `last_day` scheduled for each series.
    """
    days = days.join(zones, "zone", "left").join(
        progress.select(*SERIES, "last_day"), list(SERIES), "left"
    )
    is_counted = coalesce(col("basis") == col("current_basis"), lit(False))
    may_have_rows = ~is_counted | (col("intervals") > 0)
    days = days.withColumn(
        "new",
        col("chosen") & col("current_basis").isNotNull() & is_new_day() & may_have_rows,
    )

    start, end = delivery_window(col(DAY), settings.timezone)
    cutoff = interval_deadline(start, col(DAY), settings) - interval_literal(
        settings.publication_lag
    )
    earliest_cutoff = F.min(when(col("new"), cutoff)).over(Window.partitionBy(*SERIES))
    in_window = earliest_cutoff.isNotNull()
    if settings.train_window_days is not None:
        in_window &= end > earliest_cutoff - interval_literal(
            timedelta(days=settings.train_window_days)
        )
    return days.withColumn("in_window", in_window).withColumn(
        "to_count", col("new") | col("in_window") & ~is_counted
    )


def days_to_read(days: DataFrame, is_target: Column, settings: Settings) -> DataFrame:
    """Return the zones and days to read from the logs so that the target days' features match a full recompute."""
    lookback, lookahead = feature_window_extents(settings)
    required_days = _propagate_flag(
        days, "needed", is_target, settings, back=lookback, ahead=lookahead
    ).filter("needed")
    first_hour = hour_start(delivery_window(col(DAY), settings.timezone)[0])
    return required_days.select(
        "zone",
        explode(array(DAY, delivery_date(first_hour, settings.timezone))).alias(DAY),
    )


def changed_days(days: DataFrame, features: DataFrame) -> DataFrame:
    """Return the `history_days` rows that a run changes, given the features of its `to_count` days."""
    changed_df = days.filter("stale OR to_count").withColumnRenamed(
        "intervals", "at_least"
    )
    is_recounted = col("to_count")
    return changed_df.join(feature_days(features), list(SERIES_DAY), "left").select(
        *SERIES_DAY,
        when(is_recounted, coalesce("intervals", lit(0)))
        .otherwise(col("at_least"))
        .alias("intervals"),
        when(is_recounted, col("current_basis")).alias("basis"),
        *COUNT_COLUMNS,
    )


def _propagate_flag(
    days: DataFrame,
    output_col: str,
    flag: Column,
    settings: Settings,
    back: WindowExtent,
    ahead: WindowExtent,
) -> DataFrame:
    """Add `output_col`, true for flagged days and days within `back` before or `ahead` after one in the same series."""
    series_window = Window.partitionBy(*SERIES)
    cumulative_rows = F.sum("intervals").over(series_window.orderBy(DAY))
    extent = struct(
        array(cumulative_rows - col("intervals"), cumulative_rows).alias("rows"),
        array(*map(epoch_seconds, delivery_window(col(DAY), settings.timezone))).alias(
            "seconds"
        ),
    )
    day_extent = col("_extent")

    def nearest_flagged(order: Column) -> Column:
        running_window = series_window.orderBy(order).rowsBetween(
            Window.unboundedPreceding, 0
        )
        return last(when(flag, day_extent), ignorenulls=True).over(running_window)

    def is_within(earlier: Column, later: Column, max_gap: WindowExtent) -> Column:
        by_rows, by_time = (
            later[axis][0] - earlier[axis][1] < limit
            for axis, limit in max_gap._asdict().items()
        )
        return coalesce(by_rows | by_time, lit(False))

    in_range = is_within(nearest_flagged(asc(DAY)), day_extent, ahead) | is_within(
        day_extent, nearest_flagged(desc(DAY)), back
    )
    return (
        days.withColumn("_extent", extent)
        .withColumn(output_col, in_range)
        .drop("_extent")
    )
