"""Tests for ingesting weather responses into the lake. All payloads are synthetic; some are deliberately malformed."""

import json

import pytest

from gridtally.errors import InvalidInputError
from gridtally.jobs.ingest import get_lake_reports, land_weather
from gridtally.operators.weather_payloads import (
    parse_weather_responses,
    weather_decode,
    weather_rejects,
)
from gridtally.plans import ingest
from gridtally.settings import DAY_AHEAD, DEFAULT_SETTINGS
from gridtally.sources.lake import WEATHER, LogTable
from tests.support import collect_sorted, make_site_row, table, make_weather_response

FRESH = "wind_speed_100m_previous_day1"
OLD = "wind_speed_100m_previous_day2"
# With a one-day lead, forecasts for these times are issued before, exactly at and after the day-ahead deadline.
HOURLY_TIMESTAMPS = ["2026-01-15T16:00", "2026-01-15T17:00", "2026-01-15T18:00"]


def parse_weather_fixtures(spark, *responses):
    return parse_weather_responses(table(spark, "weather_responses", list(responses)))


def land(spark, lake_dir, *responses, settings=DEFAULT_SETTINGS):
    sites_df = table(spark, "weather_sites", [make_site_row("north", 0)])
    land_weather(
        table(spark, "weather_responses", list(responses)),
        sites_df,
        str(lake_dir),
        settings=settings,
    )
    rows = collect_sorted(
        LogTable(spark, str(lake_dir), WEATHER).scan(optional=True),
        "valid_time_utc",
        "lead_days",
        "value",
    )
    return [row[1:] for row in rows]


def test_non_numeric_json_values_decode_to_null(spark):
    mixed_type_hourly = {
        "time": HOURLY_TIMESTAMPS,
        FRESH: [1, "2", True],
        OLD: [2.5, None, 1e-7],
        "temperature_2m_previous_day1": [[1], {}, -3],
    }
    decoded_rows = collect_sorted(
        weather_decode(
            parse_weather_fixtures(spark, make_weather_response(1, mixed_type_hourly))
        ),
        "variable",
        "lead_days",
        "valid_time_utc",
        "value",
    )
    assert [row[-1] for row in decoded_rows] == [
        None,
        None,
        -3,
        1,
        None,
        None,
        2.5,
        None,
        1e-7,
    ]


def test_series_name_may_omit_model_suffix_only_if_unambiguous(spark):
    hourly = {
        "time": HOURLY_TIMESTAMPS[:1],
        FRESH: [1],
        f"{FRESH}_alpha": [2],
        OLD: [3],
        f"{OLD}_gamma": [4],
        f"{FRESH}0": [5],
    }
    parsed_df = parse_weather_fixtures(
        spark,
        make_weather_response(1, hourly),
        make_weather_response(2, hourly, ("alpha", "beta")),
    )
    assert collect_sorted(
        weather_decode(parsed_df), "response_id", "model", "lead_days", "value"
    ) == [
        (1, "alpha", 1, 2),
        (1, "alpha", 2, 3),
        (2, "alpha", 1, 2),
    ]


def test_malformed_response_is_fully_rejected_with_reason(spark):
    valid_hourly = {"time": HOURLY_TIMESTAMPS, FRESH: [1, 2, 3]}
    cases = [
        (None, "no body"),
        ("<html>busy</html>", "no JSON object"),
        (json.dumps({"hourly": valid_hourly})[:-5], "no JSON object"),
        (json.dumps({"hourly": valid_hourly}) + " and more", "no JSON object"),
        (json.dumps({"hourly": valid_hourly}) + "]", "no JSON object"),
        (json.dumps({"hourly": valid_hourly}) + "] <html>502</html>", "no JSON object"),
        (json.dumps({"hourly": valid_hourly}) + ", {}]", "no JSON object"),
        (json.dumps([{"hourly": valid_hourly}]), "no JSON object"),
        (json.dumps({"error": None, "hourly": valid_hourly}), "error answer"),
        (json.dumps({"hourly": {FRESH: [1]}}), "no hourly times"),
        (
            json.dumps(
                {
                    "hourly": valid_hourly
                    | {"time": [*HOURLY_TIMESTAMPS[:2], "2026-02-30T00:00"]}
                }
            ),
            "unreadable time",
        ),
        (
            json.dumps({"hourly": valid_hourly | {"rain": [0]}}),
            "arrays of unequal length",
        ),
        (
            json.dumps({"hourly": {"time": HOURLY_TIMESTAMPS, "rain": [0, 0, 0]}}),
            "no recognised series",
        ),
    ]
    parsed_df = parse_weather_fixtures(
        spark,
        *(
            make_weather_response(response_id, body=body)
            for response_id, (body, _) in enumerate(cases)
        ),
    )
    assert collect_sorted(weather_rejects(parsed_df), "response_id", "reason") == [
        *enumerate(reason for _, reason in cases)
    ]
    assert weather_decode(parsed_df).isEmpty()


def test_successful_reingest_removes_response_from_reject_report(spark, tmp_path):
    hourly = {"time": HOURLY_TIMESTAMPS, FRESH: [1, 2, 3]}
    responses_df = table(
        spark, "weather_responses", [make_weather_response(1, hourly, site="south")]
    )
    land(spark, tmp_path, make_weather_response(2, body=None))
    for listed_site, expected_rejects in (("north", [(1,), (2,)]), ("south", [(2,)])):
        land_weather(
            responses_df,
            table(spark, "weather_sites", [make_site_row(listed_site, 0)]),
            str(tmp_path),
        )
        assert (
            collect_sorted(
                get_lake_reports(spark, str(tmp_path)).read("weather_rejects"),
                "response_id",
            )
            == expected_rejects
        )


def test_rejects_include_unlisted_sites(spark, odd_dir):
    assert collect_sorted(
        ingest.weather_rejects(spark, odd_dir), "response_id", "reason"
    ) == [
        (4, "unlisted site"),
        (5, "arrays of unequal length"),
        (6, "no JSON object"),
        (7, "no body"),
    ]


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        (DEFAULT_SETTINGS, [(2, 4), (1, 2), (1, 3)]),
        (DAY_AHEAD, [(2, 4), (1, 2), (2, 6)]),
    ],
)
def test_ingests_latest_value_issued_by_deadline(spark, tmp_path, settings, expected):
    response = make_weather_response(
        1, {"time": HOURLY_TIMESTAMPS, FRESH: [None, 2, 3], OLD: [4, 5, 6]}
    )
    assert (
        land(
            spark,
            tmp_path,
            response,
            make_weather_response(2, body=None),
            settings=settings,
        )
        == expected
    )
    assert collect_sorted(
        get_lake_reports(spark, str(tmp_path)).read("weather_rejects"), "response_id"
    ) == [(2,)]


def test_writes_nothing_if_all_forecast_runs_miss_deadline(spark, tmp_path):
    with pytest.raises(InvalidInputError, match="after the day_ahead deadline"):
        land(
            spark,
            tmp_path,
            make_weather_response(1, {"time": HOURLY_TIMESTAMPS[2:], FRESH: [1]}),
            settings=DAY_AHEAD,
        )
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize("step", [1, -1])
def test_ingest_is_order_independent_within_one_retrieval(spark, tmp_path, step):
    first, second = [
        make_weather_response(
            1, {"time": HOURLY_TIMESTAMPS, FRESH: [1, 1, None], OLD: [1, 1, 1]}
        ),
        make_weather_response(
            2, {"time": HOURLY_TIMESTAMPS, FRESH: [None, 2, 2], OLD: [2, 2, 2]}
        ),
    ][::step]
    land(spark, tmp_path, first)
    assert land(spark, tmp_path, second) == [(1, 1), (1, 2), (1, 2)]


def test_reingest_with_later_deadline_picks_up_newer_forecast_run(spark, tmp_path):
    response = make_weather_response(
        1, {"time": HOURLY_TIMESTAMPS, FRESH: [1, 2, 3], OLD: [4, 5, 6]}
    )
    land(spark, tmp_path, response, settings=DAY_AHEAD)
    assert land(spark, tmp_path, response) == [(1, 1), (1, 2), (1, 3)]
