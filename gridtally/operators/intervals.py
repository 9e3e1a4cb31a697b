"""Market intervals: each published forecast joined to the outturn and prices with the same timestamp.

Only the forecast determines which intervals exist. An hourly forecast therefore samples the first
quarter-hour of quarter-hourly outturn and prices instead of averaging them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    greatest,
    lead,
    least,
    lit,
    pmod,
    struct,
    when,
)

from gridtally.functions.market_time import hours_between
from gridtally.names import (
    DAY,
    DAY_AHEAD_PRICE,
    FORECAST,
    GENERATION,
    IMBALANCE_PRICE,
    INTERVAL,
    PRICES,
    SERIES,
    SERIES_DAY,
    TIME,
)
from gridtally.operators.joins import salted_join
from gridtally.operators.revisions import is_series, pivot_latest_values
from gridtally.operators.zone_parts import repartition_by_zone

# The last interval of a series has no next timestamp to measure against, so it defaults to a quarter-hour.
LAST_INTERVAL_HOURS = 0.25

INTERVAL_VALUE_COLUMNS = (
    DAY,
    "interval_hours",
    "tso_forecast_mw",
    "actual_mw",
    "tso_error_mw",
    *PRICES,
)

_TECHNOLOGY_BUCKETS = 1024


def forecast_error() -> Column:
    """Return actual minus published forecast. A positive value means the forecast was too low."""
    return col("actual_mw") - col("tso_forecast_mw")


def forecast_times(log: DataFrame) -> DataFrame:
    """Return the series, delivery day and timestamp of every forecast row in a log, including duplicates."""
    return log.filter(is_series(FORECAST)).select(
        "zone", col("variable").alias("technology"), DAY, TIME
    )


def drop_actuals_without_forecast(log: DataFrame) -> DataFrame:
    """Filter out the outturn of technologies that have no forecast in the log, since it cannot join to any interval.

    Technologies are compared by hash bucket, so the collected list stays bounded regardless of cardinality.
    """
    bucket = pmod(F.hash("variable"), lit(_TECHNOLOGY_BUCKETS))
    forecast_buckets = (
        log.filter(is_series(FORECAST))
        .select(bucket.alias("bucket"))
        .distinct()
        .agg(collect_list("bucket"))
    )
    return log.filter(
        ~is_series(GENERATION) | array_contains(forecast_buckets.scalar(), bucket)
    )


def price_pivot(log: DataFrame, with_first: bool = False) -> DataFrame:
    """Pivot the day-ahead, long and short prices per zone and timestamp, taking each one's own latest revision."""
    series_filters = {
        "price_day_ahead": is_series(DAY_AHEAD_PRICE),
        "price_long": is_series(IMBALANCE_PRICE, "Long"),
        "price_short": is_series(IMBALANCE_PRICE, "Short"),
    }
    return pivot_latest_values(
        log, ["zone", TIME], series_filters, with_first=with_first
    )


def latest_nominations(nominations: DataFrame) -> DataFrame:
    """Return a trading desk's latest nomination per interval as `candidate_mw`, or null if it was withdrawn."""
    latest = F.max(struct("submitted_at_utc", "nominated_mw"))
    return nominations.groupBy(*INTERVAL).agg(
        latest["nominated_mw"].alias("candidate_mw")
    )


def spine_join(
    log: DataFrame,
    schedule: DataFrame | None = None,
    with_first: bool = False,
    parts: int | None = None,
) -> DataFrame:
    """Return one row per forecast interval with its outturn, error and prices, which are null where missing.

    `schedule` adds `candidate_mw` and must have at most one row per interval. `with_first` adds the first-published
    version of every value. If `parts` is set, the data is repartitioned by zone after revisions are resolved.
    """
    series_filters = {
        "tso_forecast_mw": is_series(FORECAST),
        "actual_mw": is_series(GENERATION),
    }
    volumes = pivot_latest_values(
        log.withColumnRenamed("variable", "technology"),
        INTERVAL,
        series_filters,
        carry=[DAY],
        with_first=with_first,
    )
    spine = repartition_by_zone(
        volumes.filter(col("tso_forecast_mw").isNotNull()), parts
    )
    spine = spine.withColumn("tso_error_mw", forecast_error())
    if schedule is not None:
        spine = spine.join(
            schedule.select(*INTERVAL, "candidate_mw"), list(INTERVAL), "left"
        )
    return spine.join(
        repartition_by_zone(price_pivot(log, with_first), parts), ["zone", TIME], "left"
    )


def day_index(timestamps: DataFrame) -> DataFrame:
    """Return the first interval start of each series and delivery day, and that of the next day with data."""
    days = timestamps.groupBy(*SERIES_DAY).agg(F.min(TIME).alias("first_time_utc"))
    return days.withColumn(
        "next_time_utc",
        lead("first_time_utc").over(Window.partitionBy(*SERIES).orderBy(DAY)),
    )


def stale_days(new_rows: DataFrame, index: DataFrame) -> DataFrame:
    """Return the rows of the updated `day_index` whose intervals may be affected by new log rows.

    A day is stale if its zone has a new row on that day, or if a forecast for a later day changes the
    duration of its last interval. `index` is the day index from before the new rows arrived.
    """
    affected_days = new_rows.select("zone", DAY, lit(True).alias("touched")).distinct()
    first_times = index.select(*SERIES_DAY, col("first_time_utc").alias(TIME))
    updated_index = day_index(forecast_times(new_rows).unionByName(first_times))
    return (
        updated_index.join(
            index.select(*SERIES_DAY, col("next_time_utc").alias("former_next")),
            list(SERIES_DAY),
            "left",
        )
        .join(affected_days, ["zone", DAY], "left")
        .filter(col("touched") | ~col("next_time_utc").eqNullSafe(col("former_next")))
        .select(updated_index.columns)
    )


def with_interval_hours(
    intervals: DataFrame, index: DataFrame | None = None
) -> DataFrame:
    """Add `interval_hours`, the time until the series' next interval. A gap therefore lengthens the preceding row.

    The duration is derived from the data because resolution varies by zone and over time. The window is
    partitioned by series and day, so a day's last row gets its next timestamp from the `day_index`. Pass
    `index` if it is cheaper than deriving it from `intervals`; days missing from it are dropped.
    """
    index = day_index(intervals) if index is None else index
    next_time = lead(TIME).over(Window.partitionBy(*SERIES_DAY).orderBy(TIME))
    hours = hours_between(col(TIME), coalesce("following", "next_time_utc"))
    return (
        intervals.withColumn("following", next_time)
        .join(index.select(*SERIES_DAY, "next_time_utc"), list(SERIES_DAY))
        .select(
            *intervals.columns,
            coalesce(hours, lit(LAST_INTERVAL_HOURS)).alias("interval_hours")
        )
    )


def build_intervals_with_hours(
    log: DataFrame, schedule: DataFrame | None = None, with_first: bool = False
) -> DataFrame:
    """Run `spine_join` and add each interval's duration, giving all the columns needed for settlement."""
    return with_interval_hours(
        spine_join(log, schedule, with_first), day_index(forecast_times(log))
    )


def cap_interval_hours(intervals: DataFrame, resolution: DataFrame) -> DataFrame:
    """Cap `interval_hours` at the series' median step, so that a gap does not lengthen the preceding row.

    `resolution` is the result of `infer_resolution`.
    """
    median_steps = resolution.filter(is_series(FORECAST)).select(
        "zone",
        col("variable").alias("technology"),
        (col("median_step_seconds") / 3600).alias("step_hours"),
    )
    capped_hours = least("interval_hours", "step_hours")
    return (
        salted_join(intervals, median_steps, SERIES, "left")
        .withColumn("interval_hours", capped_hours)
        .drop("step_hours")
    )


def build_intervals_for_days(log: DataFrame, days: DataFrame) -> DataFrame:
    """Like `build_intervals_with_hours`, but restricted to the given `day_index` rows."""
    return with_interval_hours(
        spine_join(log.join(days, ["zone", DAY], "left_semi")), days
    )


def market_intervals(log: DataFrame) -> DataFrame:
    """Build the published interval table, with forecast, outturn, error and prices for every series."""
    return build_intervals_with_hours(log).select(*INTERVAL, *INTERVAL_VALUE_COLUMNS)


def changed_intervals(
    before: DataFrame, after: DataFrame, tolerance: float
) -> DataFrame:
    """Return the rows of the interval table `after` that were 'inserted' or 'updated' relative to `before`."""
    numeric_columns = [name for name in INTERVAL_VALUE_COLUMNS if name != DAY]
    old_df = before.select(*INTERVAL, struct(*numeric_columns).alias("old"))
    change_flags = [
        coalesce(
            F.abs(col(name) - col("old")[name]) >= tolerance,
            col(name).isNull() != col("old")[name].isNull(),
        )
        for name in numeric_columns
    ]
    change_type = when(col("old").isNull(), "inserted").when(
        greatest(*change_flags), "updated"
    )
    diff_df = after.join(old_df, list(INTERVAL), "left").select(
        *INTERVAL, change_type.alias("outcome"), *INTERVAL_VALUE_COLUMNS
    )
    return diff_df.filter(col("outcome").isNotNull())
