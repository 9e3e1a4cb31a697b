"""End-to-end job tests, using zones that each have a different failure mode."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gridtally import DayRange
from gridtally.jobs.ingest import backfill, get_lake_reports
from gridtally.jobs.marts import build_marts
from gridtally.jobs.outputs import OutputStore
from gridtally.plans.ingest_sql import BACKFILL_RAW
from gridtally.sources.inputs import read_table
from tests.support import (
    WIND,
    assert_same_rows,
    make_market_response,
    collect_single_row,
    collect_sorted,
    run_sql,
    make_weather_response,
    write_tables,
    make_zone_row,
)
from tests.wind_farm import DEGENERATE, HOURS, SETTINGS, combine_farms, make_wind_farm


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    farms = combine_farms(
        make_wind_farm("sound"),
        make_wind_farm("degenerate", DEGENERATE),
        make_wind_farm("other fleet", metered_share=2.83),
        make_wind_farm("leaking", lead=0),
        make_wind_farm("misplaced"),
        make_wind_farm("no weather") | {"weather_log": []},
    )
    days = ("2026-04-09", "2026-04-09")
    hourly = {"time": ["2026-04-08T23:00"], "wind_speed_100m_previous_day1": [9]}
    return write_tables(
        tmp_path_factory.mktemp("zones"),
        **farms,
        bidding_zones=[make_zone_row("sound"), make_zone_row("misplaced", lon=20.0)],
        market_responses=[
            make_market_response(
                1,
                f"time,{WIND}",
                "2026-04-09 01:00:00+02:00,250",
                zone="sound",
                days=days,
            )
        ],
        weather_responses=[make_weather_response(1, hourly, site="sound 0", days=days)],
    )


def test_blocking_failures_are_isolated_per_series(spark, tmp_path, data_dir):
    status_df = build_marts(spark, data_dir, str(tmp_path), SETTINGS)
    outputs = OutputStore(spark, str(tmp_path))
    assert collect_sorted(
        status_df.select("zone", "status", "intervals", col("intervals_predicted") > 0)
    ) == [
        ("degenerate", "cost_blocked", len(HOURS), True),
        ("leaking", "mart_blocked", len(HOURS), None),
        ("misplaced", "settled", len(HOURS), True),
        ("no weather", "missing_input", 0, None),
        ("other fleet", "mart_blocked", len(HOURS), None),
        ("sound", "settled", len(HOURS), True),
    ]
    totals_df = (
        outputs.read("imbalance_settlement")
        .groupBy("zone")
        .agg(F.sum("savings_eur").alias("savings_eur"))
    )
    assert_same_rows(status_df.dropna().select("zone", "savings_eur"), totals_df)
    assert sorted(
        count
        for _, count in collect_sorted(outputs.read("checks").groupBy("zone").count())
    ) == [5, 5, 6, 6, 6]
    assert outputs.read("training_audit").select("zone").distinct().count() == 3

    record = collect_single_row(
        outputs.read("model_run_record").where("zone = 'sound'")
    )
    scored_pdf = (
        outputs.read("candidate_forecast").where("zone = 'sound'").dropna().toPandas()
    )
    # The model abstains on the first day (no lag features), twelve warm-up days, and the last day (no lead features).
    assert [
        record[name]
        for name in ("row_count", "days_predicted", "days_abstained", "refits")
    ] == [720, 17, 14, 3]
    assert record["intervals_scored"] == len(scored_pdf)
    assert record["mae_candidate_mw"] == pytest.approx(
        (scored_pdf.actual_mw - scored_pdf.candidate_mw).abs().mean()
    )
    assert (
        "ws_site_1,pf_site_0,pf_site_1,ws_site_sd,power_fraction," in record["features"]
    )
    assert (
        "temperature" not in record["features"]
        and outputs.read("model_run_record").count() == 3
    )


def test_mart_job_completes_when_every_series_is_blocked(spark, tmp_path):
    lake_dir = write_tables(tmp_path / "lake", **make_wind_farm("leaking", lead=0))
    assert collect_sorted(
        build_marts(spark, lake_dir, f"{tmp_path}/out", SETTINGS), "status"
    ) == [("mart_blocked",)]


def test_incremental_backfill_matches_a_single_run(spark, tmp_path, odd_dir):
    partial_df = backfill(
        spark, odd_dir, str(tmp_path), DayRange(last=date(2026, 10, 25))
    )
    assert partial_df.agg(F.max("delivery_date")).first()[0] == date(2026, 10, 25)
    full_df = backfill(spark, odd_dir, str(tmp_path))
    assert_same_rows(full_df, run_sql(BACKFILL_RAW, odd_dir))
    reports = get_lake_reports(spark, str(tmp_path))
    assert collect_sorted(reports.read("site_check").where("NOT passed"), "zone") == [
        ("a",)
    ]
    assert (
        reports.read("run_summary").agg(F.sum("row_count")).first()
        == full_df.agg(F.sum("row_count")).first()
    )
