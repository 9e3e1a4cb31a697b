import pandas as pd
import pytest

from gridtally import Selection, Settings
from gridtally.jobs import marts
from gridtally.jobs.marts import MartInputs, publish_mart
from gridtally.jobs.outputs import OutputStore
from gridtally.names import WIND_DIRECTION
from gridtally.settings import DAY_AHEAD
from tests.support import (
    RETRIEVED_AT,
    HOUR,
    QUARTER_HOUR,
    assert_same_rows,
    at,
    make_df,
    make_interval_rows,
    collect_single_row,
    collect_sorted,
    make_site_row,
    table,
    times,
    make_weather_row,
    write_tables,
)

NOON = at("2026-08-28 12:00")
SINGLE_INTERVAL_ROWS = make_interval_rows(NOON, 100, 111)


def inputs(spark, market_rows, weather_rows):
    sites_df = table(spark, "weather_sites", [make_site_row("north", 0)])
    return MartInputs(
        table(spark, "market_log", market_rows),
        table(spark, "weather_log", weather_rows),
        sites_df,
    )


def test_mart_uses_latest_values_and_capacity_weighted_weather(spark):
    market_rows = make_interval_rows(
        NOON, 100, 111, (100, 40, 160)
    ) + make_interval_rows(NOON, actual=222, retrieved=RETRIEVED_AT + HOUR)
    weather_rows = [
        make_weather_row(NOON, 10),
        make_weather_row(NOON, 14, site="south", weight=3.0, lead=1),
    ]
    row = collect_single_row(inputs(spark, market_rows, weather_rows).mart())
    expected = {
        "actual_mw": 222,
        "tso_error_mw": 122,
        "price_day_ahead": 100,
        "price_long": 40,
        "price_short": 160,
        "wind_speed_100m_v": 13,
        "wind_speed_100m_model_sd": None,
        "wind_speed_100m_issued": at("2026-08-27 12:00"),
        "ws_site_0": 10,
        "ws_site_1": None,
        "gate_closure_utc": NOON - HOUR,
    }
    assert expected.items() <= row.items()


def test_model_and_site_stddev_are_computed_separately(spark):
    speeds = {
        ("alpha", "north"): 5.0,
        ("alpha", "south"): 5.2,
        ("beta", "north"): 15.0,
        ("beta", "south"): 15.2,
    }
    weather_rows = [
        make_weather_row(NOON, speed, model=model, site=site)
        for (model, site), speed in speeds.items()
    ]
    row = collect_single_row(inputs(spark, SINGLE_INTERVAL_ROWS, weather_rows).mart())
    assert (row["wind_speed_100m_model_sd"], row["ws_site_sd"]) == pytest.approx(
        (7.0711, 0.1414), abs=1e-4
    )


def test_weather_is_forward_filled_only_within_its_hour(spark):
    market_rows = [
        row
        for time in times("2026-08-28 12:00", 5, QUARTER_HOUR)
        for row in make_interval_rows(time, 1, 1)
    ]
    mart_df = inputs(spark, market_rows, [make_weather_row(NOON, 9)]).mart()
    assert [
        speed
        for _, speed in collect_sorted(mart_df, "valid_time_utc", "wind_speed_100m_v")
    ] == [9, 9, 9, 9, None]


def test_day_ahead_mart_drops_weather_issued_after_gate_closure_but_keeps_interval(
    spark,
):
    evening = at("2026-08-28 17:00")
    row = collect_single_row(
        inputs(
            spark,
            make_interval_rows(evening, 1, 1),
            [make_weather_row(evening, 9, lead=1)],
        ).mart(DAY_AHEAD)
    )
    assert (row["gate_closure_utc"], row["wind_speed_100m_v"]) == (
        at("2026-08-27 16:00"),
        None,
    )


def test_latest_weather_only_and_circular_wind_direction_settings(spark):
    weather_rows = [
        make_weather_row(NOON, 10),
        make_weather_row(NOON, 20, retrieved_at_utc=RETRIEVED_AT + HOUR),
        make_weather_row(NOON, 350, variable=WIND_DIRECTION),
        make_weather_row(NOON, 10, variable=WIND_DIRECTION, model="beta"),
    ]
    mart_inputs = inputs(spark, SINGLE_INTERVAL_ROWS, weather_rows)
    columns = (
        "wind_speed_100m_v",
        "wind_direction_100m_v",
        "wind_direction_100m_model_sd",
    )
    corrected_df = mart_inputs.mart(
        Settings(latest_weather_only=True, circular_wind_direction=True)
    )
    assert collect_sorted(mart_inputs.mart(), *columns) == [
        pytest.approx((15, 180, 240.4), abs=0.1)
    ]
    assert collect_sorted(corrected_df, *columns) == [
        pytest.approx((20, 0, 10), abs=0.1)
    ]


def test_as_of_mart_ignores_later_revisions(spark, tmp_path):
    market_rows = SINGLE_INTERVAL_ROWS + make_interval_rows(
        NOON, actual=222, retrieved=RETRIEVED_AT + HOUR
    )
    data_dir = write_tables(
        tmp_path,
        market_log=market_rows,
        weather_log=[make_weather_row(NOON, 9)],
        weather_sites=[],
    )
    assert collect_sorted(
        MartInputs.read(spark, data_dir, as_of=RETRIEVED_AT).mart(), "actual_mw"
    ) == [(111,)]


@pytest.mark.parametrize("limit", [0, 1])
def test_zone_selection_is_broadcast_only_within_limit(
    spark, odd_dir, monkeypatch, capsys, limit
):
    monkeypatch.setattr(marts, "MAX_BROADCAST_ZONES", limit)
    mart_inputs = MartInputs.read(spark, odd_dir)
    selected_df = mart_inputs.mart_of(make_df(spark, "zone string", [("a",)]))
    assert_same_rows(selected_df, mart_inputs.mart().where("zone = 'a'"))
    selected_df.explain("extended")
    assert ("strategy=broadcast" in capsys.readouterr().out) == bool(limit)


def test_publish_reports_rejected_zones_and_rebuilds_only_selected_zones(
    spark, tmp_path
):
    def make_market_rows(actual):
        return [
            row
            for zone in "ABC"
            for row in make_interval_rows(NOON, 1, actual, zone=zone)
        ] + make_interval_rows(NOON, 1, zone="D")

    weather_rows = [make_weather_row(NOON, 9, zone=zone) for zone in "ABD"]
    outputs = OutputStore(spark, str(tmp_path))
    publish_mart(inputs(spark, make_market_rows(5), weather_rows), outputs)
    publish_mart(
        inputs(spark, make_market_rows(6), weather_rows),
        OutputStore(spark, str(tmp_path), Selection(["B"])),
    )
    rebuilt_df = outputs.read("forecast_error")
    assert collect_sorted(rebuilt_df, "zone", "actual_mw", "price_long") == [
        ("A", 5, None),
        ("B", 6, None),
    ]
    assert collect_sorted(
        outputs.read("zone_inputs").where("refused"),
        "zone",
        "outturn_days",
        "weather_days",
    ) == [
        ("C", 1, 0),
        ("D", 0, 1),
    ]


def test_rebuild_deletes_rows_of_newly_rejected_zone(spark, tmp_path):
    market_rows = [
        row for zone in "AB" for row in make_interval_rows(NOON, 1, 5, zone=zone)
    ]
    weather_rows = [make_weather_row(NOON, 9, zone=zone) for zone in "AB"]
    outputs = OutputStore(spark, str(tmp_path))
    initial_df = publish_mart(inputs(spark, market_rows, weather_rows), outputs)
    publish_mart(
        inputs(spark, market_rows, weather_rows[1:]),
        OutputStore(spark, str(tmp_path), Selection(["A"])),
    )
    assert_same_rows(outputs.read("forecast_error"), initial_df.where("zone = 'B'"))
    assert collect_sorted(outputs.read("zone_inputs"), "zone", "refused") == [
        ("A", True),
        ("B", False),
    ]


def test_as_of_mart_does_not_overwrite_current_mart(spark, tmp_path):
    market_rows = make_interval_rows(NOON, 1, 5) + make_interval_rows(
        NOON, actual=7, prices=(50, 40, 60), retrieved=RETRIEVED_AT + HOUR
    )
    lake_dir = write_tables(
        tmp_path / "lake",
        market_log=market_rows,
        weather_log=[make_weather_row(NOON, 9)],
        weather_sites=[],
    )
    outputs = OutputStore(spark, f"{tmp_path}/out")
    publish_mart(MartInputs.read(spark, lake_dir), outputs)
    as_of_df, before_retrieval_df = (
        marts.publish_mart_as_of(spark, lake_dir, f"{tmp_path}/out", as_of)
        for as_of in (RETRIEVED_AT, NOON)
    )
    assert (
        collect_sorted(as_of_df, "actual_mw", "price_long") == [(5, None)]
        and before_retrieval_df.isEmpty()
    )
    assert collect_sorted(
        outputs.read("forecast_error"), "actual_mw", "price_long"
    ) == [(7, 40)]


def test_published_mart_is_sorted_by_time_within_each_series(spark, tmp_path, odd_dir):
    published_df = publish_mart(
        MartInputs.read(spark, odd_dir), OutputStore(spark, str(tmp_path))
    )
    stored_pdf = pd.concat(
        pd.read_parquet(path) for path in (tmp_path / "forecast_error").rglob("part-*")
    )
    assert len(stored_pdf) == published_df.count()
    assert stored_pdf.groupby(
        ["zone", "technology"]
    ).valid_time_utc.is_monotonic_increasing.all()
