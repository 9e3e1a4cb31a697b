"""Tests for bidding zones in different time zones that share one lake and one set of tables."""

from datetime import date

import pytest

from gridtally import selection
from gridtally.cli import main
from gridtally.jobs.ingest import get_lake_reports
from gridtally.names import DAY
from gridtally.settings import DAY_AHEAD
from gridtally.sources.inputs import read_table
from tests.support import (
    WIND,
    at,
    make_df,
    make_market_response,
    collect_sorted,
    make_site_row,
    table,
    make_weather_response,
    write_tables,
)

BRUSSELS = "Europe/Brussels"
HELSINKI = "Europe/Helsinki"
LONDON = "Europe/London"


def make_timezones_df(spark, *rows):
    return make_df(spark, "zone string, timezone string", list(rows))


def test_backfill_assigns_local_delivery_date_per_zone(spark, tmp_path):
    days = ("2026-01-15", "2026-01-16")
    line = "2026-01-15 22:00:00+00:00,250"
    hourly = {"time": ["2026-01-15T22:00"], "wind_speed_100m_previous_day1": [9]}
    data_dir = write_tables(
        tmp_path,
        bidding_zones=[],
        weather_sites=[make_site_row("a", 0, "A"), make_site_row("h", 0, "H")],
        market_responses=[
            make_market_response(i, f"time,{WIND}", line, zone=zone, days=days)
            for i, zone in enumerate("AH")
        ],
        weather_responses=[
            make_weather_response(i, hourly, site=site, days=days)
            for i, site in enumerate("ahx")
        ],
    )
    make_timezones_df(spark, ("H", HELSINKI)).write.parquet(f"{data_dir}/timezones")
    main(
        [
            "backfill",
            "--input",
            data_dir,
            "--lake",
            f"{data_dir}/lake",
            "--timezones-from",
            f"{data_dir}/timezones",
        ]
    )
    for table_name in ("market_log", "weather_log"):
        ingested_rows = collect_sorted(
            read_table(spark, f"{data_dir}/lake", table_name), "zone", DAY
        )
        assert ingested_rows == [("A", date(2026, 1, 15)), ("H", date(2026, 1, 16))]
    reports = get_lake_reports(spark, f"{data_dir}/lake")
    assert (
        collect_sorted(reports.read("weather_rejects"), "site") == [("x",)]
        and reports.read("run_summary").count() == 4
    )
