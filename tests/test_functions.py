from datetime import date, time

import pytest
from pyspark.sql.functions import col

from gridtally import Horizon, Settings
from gridtally.functions import market_time, parsing
from gridtally.functions.columns import correlation
from gridtally.functions.physics import power_fraction
from gridtally.settings import DAY_AHEAD, DEFAULT_SETTINGS
from tests.support import at, make_df

BRUSSELS = "Europe/Brussels"


def evaluate(spark, data_type, values, expression):
    df = make_df(spark, f"given {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression(col("given"))).collect()]


def test_delivery_days_have_23_24_or_25_hours(spark):
    days = [date(2026, 1, 15), date(2026, 3, 29), date(2026, 8, 28), date(2026, 10, 25)]
    lengths = evaluate(
        spark,
        "date",
        days,
        lambda day: market_time.hours_between(
            *market_time.delivery_window(day, BRUSSELS)
        ),
    )
    assert lengths == [24, 23, 24, 25]


def test_day_ahead_deadline_uses_local_time_across_dst(spark):
    expected = {
        date(2026, 1, 15): at("2026-01-14 17:00"),
        date(2026, 3, 29): at("2026-03-28 17:00"),
        date(2026, 3, 30): at("2026-03-29 16:00"),
        date(2026, 10, 25): at("2026-10-24 16:00"),
        date(2026, 10, 26): at("2026-10-25 17:00"),
    }
    assert evaluate(
        spark,
        "date",
        expected,
        lambda day: market_time.decision_deadline(day, DEFAULT_SETTINGS),
    ) == [*expected.values()]


@pytest.mark.parametrize(
    ("settings", "deadline"),
    [
        (DEFAULT_SETTINGS, "2026-08-27 21:15"),
        (DAY_AHEAD, "2026-08-27 16:00"),
        (
            Settings(
                "Asia/Kolkata",
                Horizon.DAY_AHEAD,
                day_ahead_deadline=time(12, 45),
                use_tso_forecast=False,
            ),
            "2026-08-27 07:15",
        ),
    ],
)
def test_interval_deadline(spark, settings, deadline):
    def deadline_expr(start):
        return market_time.interval_deadline(
            start, market_time.delivery_date(start, settings.timezone), settings
        )

    assert evaluate(
        spark, "timestamp_ntz", [at("2026-08-27 22:15")], deadline_expr
    ) == [at(deadline)]


def test_repeated_dst_hour_maps_to_the_same_local_hour(spark):
    timestamps = [at("2026-10-25 00:30"), at("2026-10-25 01:30")]
    assert evaluate(
        spark,
        "timestamp_ntz",
        timestamps,
        lambda ts: market_time.local_hour(ts, BRUSSELS),
    ) == [2, 2]


def test_session_timezone_dst_gap_does_not_affect_utc_timestamps(spark):
    gap_timestamps = [at("2026-03-08 02:45")]
    assert evaluate(spark, "timestamp_ntz", gap_timestamps, market_time.hour_start) == [
        at("2026-03-08 02:00")
    ]
    assert evaluate(
        spark, "timestamp_ntz", gap_timestamps, market_time.epoch_seconds
    ) == [1772937900]


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {"1": 1, " -2.5 ": -2.5, "+.5": 0.5, "3.": 3, "1E3": 1000, "0": 0}
    invalid = [
        "",
        " ",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "1,5",
        "12 MW",
        "e5",
        "1\n",
        "\t1",
        None,
    ]
    assert evaluate(spark, "string", [*valid, *invalid], parsing.parse_number) == [
        *valid.values()
    ] + [None] * len(invalid)


def test_parse_offset_time_requires_an_offset_and_a_valid_date(spark):
    valid = {
        "2026-10-25 02:15:00+01:00": at("2026-10-25 01:15"),
        "2026-03-08T02:30Z": at("2026-03-08 02:30"),
    }
    invalid = ["2026-10-25 02:15:00", "2026-02-30 04:00:00+01:00", "2026", "NaT", ""]
    parsed = evaluate(spark, "string", [*valid, *invalid], parsing.parse_offset_time)
    assert parsed == [*valid.values()] + [None] * len(invalid)


def test_power_curve(spark):
    expected = {
        0: 0,
        2.9: 0,
        3: 0,
        5: 0.050879,
        7.75: 0.227651,
        10: 0.505159,
        12.5: 1,
        24.9: 1,
        25: 0,
        30: 0,
    }
    assert evaluate(spark, "double", expected, power_fraction) == pytest.approx(
        [*expected.values()], abs=1e-6
    )
    assert (
        evaluate(spark, "double", [None, float("nan"), float("inf")], power_fraction)
        == [None] * 3
    )


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1, 2), (2, 4), (3, 6), (9, None)], 1),
        ([(0.1, 1), (0.1, 2), (0.1, 3)], None),
        ([(1, 2)], None),
        ([], None),
    ],
)
def test_correlation_is_null_where_undefined(spark, pairs, expected):
    result = (
        make_df(spark, "x double, y double", pairs)
        .agg(correlation(col("x"), col("y")))
        .first()[0]
    )
    assert result == pytest.approx(expected)
