"""Tests for streaming ingestion and market analyses on a lake with bidding zones in different time zones.

At 22:00 UTC on 15 January it is 23:00 in zone A, which uses the default time zone, and already the 16th in zone H.
"""

from datetime import date

import pytest

from gridtally.cli import main
from gridtally.jobs.ingest import get_lake_reports
from gridtally.jobs.outputs import OutputStore
from gridtally.names import DAY, DEADLINE
from gridtally.sources.inputs import read_table
from tests.support import (
    HOUR,
    WIND,
    at,
    make_df,
    make_interval_rows,
    to_delivery_date,
    make_market_response,
    collect_sorted,
    make_site_row,
    make_weather_response,
    make_weather_row,
    write_file,
    write_tables,
    make_zone_row,
)

LATE_EVENING = at("2026-01-15 22:00")
DAYS = ("2026-01-15", "2026-01-16")
LOCAL_DELIVERY_DATES = [("A", date(2026, 1, 15)), ("H", date(2026, 1, 16))]


@pytest.fixture
def run(spark, tmp_path):
    make_df(
        spark, "zone string, timezone string", [("H", "Europe/Helsinki")]
    ).write.parquet(f"{tmp_path}/timezones")
    return lambda *args: main(
        [*map(str, args), "--timezones-from", f"{tmp_path}/timezones"]
    )


@pytest.fixture
def stream(run, tmp_path):
    def write_batch_and_run(command, table_name, rows, *options):
        landing_dir = tmp_path / "landing"
        write_file(
            landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet",
            table_name,
            rows,
        )
        run(
            command,
            "--landing",
            landing_dir,
            "--checkpoint",
            tmp_path / "checkpoint",
            *options,
        )

    return write_batch_and_run


def make_rows_for_both_zones(time, *values, **kwargs):
    helsinki_rows = [
        row | {DAY: to_delivery_date(time + HOUR)}
        for row in make_interval_rows(time, *values, zone="H", **kwargs)
    ]
    return make_interval_rows(time, *values, **kwargs) + helsinki_rows


def test_market_stream_assigns_local_delivery_date_per_zone(spark, tmp_path, stream):
    lines = f"time,{WIND}", f"{LATE_EVENING}+00:00,250"
    responses = [
        make_market_response(response_id, *lines, zone=zone, days=DAYS)
        for response_id, zone in enumerate("AH")
    ]
    stream("ingest-market", "market_responses", responses, "--lake", tmp_path)
    assert (
        collect_sorted(read_table(spark, str(tmp_path), "market_log"), "zone", DAY)
        == LOCAL_DELIVERY_DATES
    )


def test_weather_stream_uses_site_timezone_and_reports_unknown_site_once(
    spark, tmp_path, stream
):
    lake_dir = write_tables(
        tmp_path, weather_sites=[make_site_row("a", 0, "A"), make_site_row("h", 0, "H")]
    )
    hourly = {"time": ["2026-01-15T22:00"], "wind_speed_100m_previous_day1": [9]}
    responses = [
        make_weather_response(response_id, hourly, site=site, days=DAYS)
        for response_id, site in enumerate("ahx")
    ]
    stream("ingest-weather", "weather_responses", responses, "--lake", lake_dir)
    assert (
        collect_sorted(read_table(spark, lake_dir, "weather_log"), "zone", DAY)
        == LOCAL_DELIVERY_DATES
    )
    assert collect_sorted(
        get_lake_reports(spark, lake_dir).read("weather_rejects"), "site"
    ) == [("x",)]


def test_as_of_mart_uses_local_day_ahead_deadline_per_zone(spark, tmp_path, run):
    weather_rows = [
        make_weather_row(LATE_EVENING, 8, zone=zone, delivery_date=local_date)
        for zone, local_date in LOCAL_DELIVERY_DATES
    ]
    lake_dir = write_tables(
        tmp_path,
        market_log=make_rows_for_both_zones(LATE_EVENING, 5, 6),
        weather_log=weather_rows,
        weather_sites=[],
    )
    run(
        "past-mart",
        "2027-01-01",
        "--lake",
        lake_dir,
        "--output",
        lake_dir,
        "--horizon",
        "day_ahead",
    )
    mart_df = OutputStore(spark, f"{lake_dir}/as_of/20270101T000000").read(
        "forecast_error"
    )
    assert collect_sorted(mart_df, "zone", DEADLINE) == [
        ("A", at("2026-01-14 17:00")),
        ("H", at("2026-01-15 16:00")),
    ]


def test_screening_uses_local_month_boundary_per_zone(spark, tmp_path, run):
    market_rows = make_rows_for_both_zones(at("2026-01-31 21:00"), 5, 6, (50, 40, 80))
    market_rows += make_rows_for_both_zones(at("2026-01-31 22:00"), 5, 6, (50, 20, 60))
    run(
        "screen",
        "--lake",
        write_tables(tmp_path, market_log=market_rows),
        "--output",
        tmp_path,
    )
    screening_df = OutputStore(spark, str(tmp_path)).read("target_screening")
    assert collect_sorted(
        screening_df, "zone", "min_monthly_tau", "max_monthly_tau"
    ) == [("A", 0.5, 0.5), ("H", 0.25, 0.75)]


def test_explore_uses_local_date_range_and_hours_per_zone(spark, tmp_path, run):
    flow = {"border": "X", "direction": "export", "mw": 1.0}
    data_dir = write_tables(
        tmp_path,
        bidding_zones=[make_zone_row("A"), make_zone_row("H")],
        market_log=[
            row
            for time in (LATE_EVENING, LATE_EVENING + HOUR)
            for row in make_rows_for_both_zones(time, 5, 6, (50, 40, 80))
        ],
        border_flows=[
            flow | {"zone": zone, "valid_time_utc": LATE_EVENING} for zone in "AH"
        ],
    )
    run("explore", "--input", data_dir, "--output", data_dir, "--first-day", DAYS[1])
    outputs = OutputStore(spark, data_dir)
    assert collect_sorted(
        outputs.read("hourly_price_profile"), "zone", "local_hour"
    ) == [("A", 0), ("H", 0), ("H", 1)]
    assert collect_sorted(outputs.read("net_position"), "zone") == [("H",)]
    assert collect_sorted(outputs.read("market_overview"), "zone") == [("A",), ("H",)]
