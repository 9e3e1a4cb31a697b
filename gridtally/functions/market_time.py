"""Market time expressions: delivery days, deadlines and issue times.

Timestamps are `timestamp_ntz` values in UTC, and nothing here depends on the session time zone.
Spark's `date_trunc`, `timestamp_diff` and casts would interpret these values in the session time zone, so they
are avoided. Time zone conversion goes through epoch seconds, which is five times cheaper per row than
`convert_timezone`.
"""

from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_from_unix_date,
    date_sub,
    expr,
    floor,
    from_utc_timestamp,
    hour,
    lit,
    make_dt_interval,
    timestamp_seconds,
    to_utc_timestamp,
    unix_date,
    unix_seconds,
    unix_timestamp,
    when,
    window,
)

from gridtally.settings import DayRange, Horizon, Settings

_EPOCH = datetime(1970, 1, 1)


def instant(moment: datetime) -> Column:
    """Return a UTC timestamp literal. A naive `moment` is assumed to be UTC."""
    if moment.tzinfo:
        moment = moment.astimezone(UTC).replace(tzinfo=None)
    return lit(moment.isoformat()).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Return a day-time interval literal for `duration`."""
    return expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def epoch_seconds(moment: Column) -> Column:
    """Return the whole seconds since the Unix epoch."""
    return unix_timestamp(moment.cast("timestamp_ntz"))


def with_epoch_offsets(df: DataFrame, **timestamp_cols: str) -> DataFrame:
    """For each `name=timestamp_col`, add a column with the exact interval from the Unix epoch to that timestamp.

    Interval arithmetic is plain integer arithmetic, whereas timestamps need a calendar conversion for every row.
    Only timestamps with fractional seconds take that slow path here.
    """
    for offset_col, timestamp_col in timestamp_cols.items():
        timestamp = col(timestamp_col)
        # Coalesce first, because a time window drops rows with a null timestamp.
        is_whole_second = (
            window(coalesce(timestamp, instant(_EPOCH)), "1 second")["start"]
            == timestamp
        )
        seconds = epoch_seconds(timestamp).cast("interval second")
        df = df.withColumn(
            offset_col,
            when(is_whole_second, seconds).otherwise(timestamp - instant(_EPOCH)),
        )
    return df


def from_epoch_offset(offset: Column) -> Column:
    """Convert an interval since the Unix epoch to a UTC timestamp."""
    return instant(_EPOCH) + offset


def zoned_to_utc(moment: Column) -> Column:
    """Convert a time-zone-aware `timestamp` to a UTC `timestamp_ntz`, with second precision."""
    return instant(_EPOCH) + unix_seconds(moment).cast("interval second")


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a UTC timestamp."""
    return instant(_EPOCH) + (micros.cast("decimal(19,0)") * expr("0.000001")).cast(
        "interval second"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed difference `end - start` in seconds, with microsecond precision."""
    return (end - start).cast("decimal(18,6)").cast("double")


def hours_between(start: Column, end: Column) -> Column:
    """Return the signed difference `end - start` in fractional hours."""
    return seconds_between(start, end) / 3600


def start_of_day(day: Column) -> Column:
    """Return midnight at the start of a date, without time zone conversion."""
    return day.cast("timestamp_ntz")


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return start_of_day(moment.cast("date")) + make_dt_interval(hours=hour(moment))


def to_local_time(moment: Column, timezone: str) -> Column:
    """Convert a UTC timestamp to the market's local time."""
    return zoned_to_utc(
        from_utc_timestamp(timestamp_seconds(epoch_seconds(moment)), timezone)
    )


def delivery_date(moment: Column, timezone: str) -> Column:
    """Return the local delivery date of a UTC timestamp."""
    local_seconds = unix_seconds(
        from_utc_timestamp(timestamp_seconds(epoch_seconds(moment)), timezone)
    )
    return date_from_unix_date(floor(local_seconds / 86400).cast("int"))


def local_hour(moment: Column, timezone: str) -> Column:
    """Return the local hour of day. Both occurrences of the repeated hour at the end of DST get the same value."""
    return hour(to_local_time(moment, timezone))


def format_month(day: Column) -> Column:
    """Format a date as yyyy-MM."""
    return day.cast("string").substr(1, 7)


def local_to_utc(day: Column, local_time: time, timezone: str) -> Column:
    """Return the UTC timestamp of `local_time` on `day` in the given time zone."""
    return from_epoch_offset(_local_to_epoch_offset(day, local_time, timezone))


def _local_to_epoch_offset(day: Column, local_time: time, timezone: str) -> Column:
    local_seconds = unix_date(day).cast("long") * 86400 + (
        local_time.hour * 3600 + local_time.minute * 60 + local_time.second
    )
    return unix_seconds(
        to_utc_timestamp(timestamp_seconds(local_seconds), timezone)
    ).cast("interval second")


def delivery_window(day: Column, timezone: str) -> tuple[Column, Column]:
    """Return the UTC start and exclusive end of a delivery day, which lasts 23, 24 or 25 hours depending on DST."""
    return local_to_utc(day, time(0), timezone), local_to_utc(
        date_add(day, 1), time(0), timezone
    )


def decision_deadline(day: Column, settings: Settings) -> Column:
    """Return the day-ahead scheduling deadline of a delivery day, which is a fixed local time on the previous day."""
    return local_to_utc(
        date_sub(day, 1), settings.day_ahead_deadline, settings.timezone
    )


def interval_deadline(start: Column, day: Column, settings: Settings) -> Column:
    """Return the scheduling deadline of an interval on delivery day `day`, for the configured horizon."""
    if settings.horizon is Horizon.DAY_AHEAD:
        return decision_deadline(day, settings)
    return start - interval_literal(settings.intraday_lead)


def deadline_epoch_offset(
    start_offset: Column, day: Column, settings: Settings
) -> Column:
    """Return `interval_deadline` as an epoch offset, given a `start_offset` from `with_epoch_offsets`."""
    if settings.horizon is Horizon.DAY_AHEAD:
        return _local_to_epoch_offset(
            date_sub(day, 1), settings.day_ahead_deadline, settings.timezone
        )
    return start_offset - interval_literal(settings.intraday_lead)


def issue_time(valid_time: Column, lead_days: Column) -> Column:
    """Return the latest possible issue time of a weather forecast with the given lead time."""
    return valid_time - make_dt_interval(days=lead_days)


def in_day_range(day: Column, day_range: DayRange) -> Column:
    """Return a predicate that is true when `day` is within the inclusive range."""
    condition = lit(True)
    if day_range.first:
        condition &= day >= lit(day_range.first)
    if day_range.last:
        condition &= day <= lit(day_range.last)
    return condition


def overlaps_day_range(days: DayRange) -> Column:
    """Return a predicate that is true when a response's `first_day` to `last_day` range overlaps `days`."""
    return in_day_range(col("last_day"), DayRange(first=days.first)) & in_day_range(
        col("first_day"), DayRange(last=days.last)
    )


def day_bounds(day_range: DayRange, timezone: str) -> tuple[Column, Column]:
    """Return the UTC start and exclusive end of a range of delivery days. Open bounds use the min or max timestamp."""

    def local_midnight(day: date) -> Column:
        return instant(datetime.combine(day, time(0), ZoneInfo(timezone)))

    return (
        local_midnight(day_range.first) if day_range.first else instant(datetime.min),
        (
            local_midnight(day_range.last + timedelta(days=1))
            if day_range.last
            else instant(datetime.max)
        ),
    )
