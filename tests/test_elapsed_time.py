"""Log rows are bucketed into days with integer arithmetic, which must match calendar arithmetic exactly."""

from datetime import datetime

from pyspark.sql.functions import col

from gridtally.functions import market_time
from gridtally.names import TIME
from gridtally.operators.day_rows import pack_days, aggregate_per_slot, explode_days
from tests.support import collect_sorted

TIMESTAMPS = [
    datetime(1969, 12, 31, 22, 59, 59, 500_000),
    datetime(1969, 12, 31, 23),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 3, 8, 2, 30, 0, 1),
    datetime(2026, 10, 24, 22),
    None,
]


def make_timestamps_df(spark):
    return spark.createDataFrame(
        [(ts, 1.0) for ts in TIMESTAMPS], f"{TIME} timestamp_ntz, value double"
    )


def test_epoch_offsets_preserve_fractional_seconds_and_nulls(spark):
    expected = [(ts, ts and ts - datetime(1970, 1, 1)) for ts in TIMESTAMPS]
    assert (
        collect_sorted(
            market_time.with_epoch_offsets(make_timestamps_df(spark), elapsed=TIME),
            TIME,
            "elapsed",
        )
        == expected
    )


def test_pack_and_explode_days_round_trips_timestamps(spark):
    for timezone in (None, "Europe/Brussels"):
        packed_df = pack_days(
            make_timestamps_df(spark),
            [],
            {"value": aggregate_per_slot("max", "value")},
            timezone,
        )
        assert collect_sorted(explode_days(packed_df, "value"), TIME, "value") == [
            (ts, 1.0) for ts in TIMESTAMPS
        ]


def test_delivery_date_matches_local_date(spark):
    delivery_date = market_time.delivery_date(col(TIME), "Europe/Brussels")
    local_date = market_time.to_local_time(col(TIME), "Europe/Brussels").cast("date")
    assert collect_sorted(
        make_timestamps_df(spark).select(TIME, delivery_date)
    ) == collect_sorted(make_timestamps_df(spark).select(TIME, local_date))
