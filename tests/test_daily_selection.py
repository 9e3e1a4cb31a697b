"""Tests for the daily run with a changing series selection and per-zone time zones. The zones are synthetic."""

from datetime import timedelta

from gridtally import Selection
from gridtally.jobs.outputs import OutputStore
from gridtally.names import DAY, TIME
from tests.support import WIND, make_df, collect_sorted
from tests.test_daily_look_back import DailyJobHarness, day
from tests.wind_farm import combine_farms, make_wind_farm


def collect_scheduled_days(df):
    return collect_sorted(df.select("zone", DAY).distinct())


def test_newly_selected_series_is_backfilled_from_already_processed_files(
    spark, tmp_path
):
    harness = DailyJobHarness(
        spark, tmp_path, combine_farms(make_wind_farm("A"), make_wind_farm("B"))
    )
    harness.land_through(7)
    assert collect_scheduled_days(harness.run(selection=Selection(["A"]))) == [
        ("A", day(offset)) for offset in range(8)
    ]
    harness.land_through(8)
    selection = Selection.from_table(
        make_df(spark, "zone string, technology string", [("A", "Solar"), ("B", WIND)])
    )
    assert collect_scheduled_days(harness.run(selection=selection)) == [
        ("B", day(offset)) for offset in range(9)
    ]
    assert collect_scheduled_days(harness.run()) == [("A", day(8))]
    harness.assert_equals_a_backtest(f"zone = 'B' OR delivery_date = DATE '{day(8)}'")


def test_single_run_and_model_directory_support_per_zone_timezones(spark, tmp_path):
    tokyo_farm = make_wind_farm("T")
    for log_name in ("market_log", "weather_log"):
        tokyo_farm[log_name] = [
            row | {DAY: (row[TIME] + timedelta(hours=9)).date()}
            for row in tokyo_farm[log_name]
        ]
    harness = DailyJobHarness(
        spark, tmp_path, combine_farms(make_wind_farm("A"), tokyo_farm)
    )
    timezones_df = make_df(spark, "zone string, timezone string", [("T", "Asia/Tokyo")])
    harness.land_through(7)
    harness.run(timezones=timezones_df)
    harness.land(lambda row: (row["zone"], row[DAY]) == ("T", day(8)))
    with harness.only_readable(6, 7, 8):
        added_df = harness.run(timezones=timezones_df)
    assert (
        collect_scheduled_days(added_df) == [("T", day(8))]
        and collect_sorted(added_df, TIME)[0][0].hour == 15
    )
    watermarks = collect_sorted(
        OutputStore(spark, f"{tmp_path}/models").read("latest_models"),
        "zone",
        "last_day",
    )
    assert watermarks == [("A", day(7)), ("T", day(8))]
    harness.assert_equals_a_backtest("zone = 'A'")
    harness.assert_equals_a_backtest(
        f"zone = 'T' AND delivery_date = DATE '{day(8)}'", timezone="Asia/Tokyo"
    )
