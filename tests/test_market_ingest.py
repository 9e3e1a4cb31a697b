"""Tests for ingesting market responses into the lake. All payloads are synthetic; some are deliberately malformed."""

import shutil
from datetime import date
from itertools import permutations

import pytest

from gridtally import DayRange
from gridtally.jobs.ingest import get_lake_reports, land_market, land_wide_table
from gridtally.names import DAY_AHEAD_PRICE, FORECAST, GENERATION
from gridtally.operators.market_payloads import (
    market_rows,
    parse_responses,
    filter_responses_for_days,
)
from gridtally.sources import files
from gridtally.sources.inputs import read_table
from gridtally.sources.lake import MARKET, LogTable
from tests.support import (
    RETRIEVED_AT,
    HOUR,
    at,
    make_df,
    make_market_log_row,
    make_market_response,
    get_query_plan,
    collect_sorted,
    table,
    without_broadcast,
    write_tables,
)

TEN = "2026-01-15 10:00:00+01:00"
ELEVEN = "2026-01-15 11:00:00+01:00"
TEN_UTC = at("2026-01-15 09:00")
ELEVEN_UTC = at("2026-01-15 10:00")
CELL_COLUMNS = ("valid_time_utc", "variable", "value")


def decode_market_responses(spark, *responses):
    parsed_df = parse_responses(table(spark, "market_responses", list(responses)))
    return collect_sorted(market_rows(parsed_df).dropna(subset="value"), *CELL_COLUMNS)


def land(spark, lake_dir, *responses, **options):
    land_market(
        table(spark, "market_responses", list(responses)), str(lake_dir), **options
    )


def landed(spark, lake_dir):
    return collect_sorted(
        LogTable(spark, str(lake_dir), MARKET).scan(optional=True), *CELL_COLUMNS
    )


def test_unpivots_wide_csv_to_long_utc_rows(spark):
    body = (
        "time,Solar,\r",
        f"{TEN}, 5 ,6\r",
        f"{ELEVEN},n/e,NaN\r",
        f"{ELEVEN},7\r",
        "soon,1,1",
    )
    assert decode_market_responses(spark, make_market_response(1, *body)) == [
        (TEN_UTC, "Solar", 5),
        (TEN_UTC, "value", 6),
    ]


def test_generation_is_net_of_consumption(spark):
    header = "time,Hydro|Actual Aggregated,Hydro|Actual Consumption,Gas|Actual Aggregated,Gas|Planned"
    response = make_market_response(
        1, header, f"{TEN},10,25,3,99", f"{ELEVEN},,4,,99", dataset=GENERATION
    )
    assert decode_market_responses(spark, response) == [
        (TEN_UTC, "Gas", 3),
        (TEN_UTC, "Hydro", -15),
        (ELEVEN_UTC, "Hydro", -4),
    ]


def test_day_ahead_price_is_read_from_second_field_regardless_of_header(spark):
    response = make_market_response(
        1, "time,0,extra", f"{TEN},-3,8", f"{ELEVEN},,8", dataset=DAY_AHEAD_PRICE
    )
    assert decode_market_responses(spark, response) == [
        (TEN_UTC, "day_ahead_price", -3)
    ]


def test_later_chunk_replaces_entire_line_even_outside_its_date_range(spark):
    earlier_chunk = make_market_response(
        1, "time,Solar,Wind", f"{TEN},1,2", f"{ELEVEN},3,4"
    )
    later_chunk = make_market_response(2, "time,Solar,Wind", f"{TEN},9,9", f"{TEN},5,")
    next_day_chunk = make_market_response(
        3, "time,Solar,Wind", f"{ELEVEN},6,6", days=("2026-01-16", "2026-01-16")
    )
    assert decode_market_responses(
        spark, later_chunk, earlier_chunk, next_day_chunk, later_chunk
    ) == [(TEN_UTC, "Solar", 5)]


@pytest.mark.parametrize("order", list(permutations(range(3))))
def test_ingestion_is_independent_of_chunk_order(spark, tmp_path, order):
    chunks = [
        make_market_response(1, "time,Solar,Wind", f"{TEN},1,2", f"{ELEVEN},3,4"),
        make_market_response(2, "time,Solar,Wind", f"{TEN},5,"),
        make_market_response(3, "time,Solar,Wind", f"{ELEVEN},,"),
    ]
    for index in order:
        land(spark, tmp_path, chunks[index])
    assert landed(spark, tmp_path) == [(TEN_UTC, "Solar", 5)]


def test_ingestion_is_idempotent_and_appends_new_retrievals(spark, tmp_path):
    response = make_market_response(1, "time,Solar", f"{TEN},1")
    land(spark, tmp_path, response)
    land(
        spark,
        tmp_path,
        response,
        make_market_response(
            2, "time,Solar", f"{TEN},2", retrieved_at_utc=RETRIEVED_AT + HOUR
        ),
    )
    assert landed(spark, tmp_path) == [(TEN_UTC, "Solar", 1), (TEN_UTC, "Solar", 2)]


def test_interrupted_run_loses_no_rows_and_completes_on_retry(
    spark, tmp_path, monkeypatch
):
    land(spark, tmp_path, make_market_response(1, "time,Solar,Wind", f"{TEN},1,2"))
    correction = make_market_response(
        2, "time,Solar,Wind", f"{TEN},3,4", f"{ELEVEN},5,6"
    )
    original_append = LogTable.append
    corrected_rows = [
        (TEN_UTC, "Solar", 3),
        (TEN_UTC, "Wind", 4),
        (ELEVEN_UTC, "Solar", 5),
        (ELEVEN_UTC, "Wind", 6),
    ]

    def raise_connection_error(*args):
        raise ConnectionError

    def fail_after_partial_append(log, df):
        original_append(log, df.filter("variable = 'Solar'"))
        raise_connection_error()

    for target, attr_name, failing_stub, expected_rows in (
        (
            files,
            "create_text",
            raise_connection_error,
            [(TEN_UTC, "Solar", 1), (TEN_UTC, "Wind", 2)],
        ),
        (LogTable, "append", fail_after_partial_append, corrected_rows[:3]),
    ):
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(target, attr_name, failing_stub)
            land(spark, tmp_path, correction)
        assert landed(spark, tmp_path) == expected_rows
    land(spark, tmp_path, correction)
    assert landed(spark, tmp_path) == corrected_rows


def test_days_without_corrections_are_read_without_a_join(spark, tmp_path):
    both_days = ("2026-01-15", "2026-01-16")
    next_day = date(2026, 1, 16)
    land(
        spark,
        tmp_path,
        make_market_response(
            1, "time,Solar", f"{TEN},1", "2026-01-16 10:00:00Z,2", days=both_days
        ),
    )
    land(spark, tmp_path, make_market_response(2, "time,Solar", f"{TEN},3"))
    log = LogTable(without_broadcast(spark), str(tmp_path), MARKET)
    assert "Exchange" not in get_query_plan(log.scan(days=DayRange(first=next_day)))
    assert "Exchange" in get_query_plan(
        log.scan()
    ) and "NOT (delivery_date = 2026-01-15)" in get_query_plan(log.scan())
    assert collect_sorted(log.scan(), "value") == [(2,), (3,)]


def test_day_range_filter_is_pushed_down_and_keeps_later_chunks_of_same_request(
    spark, tmp_path
):
    day = date(2026, 1, 15)
    later_days = ("2026-01-16", "2026-01-16")
    responses = [
        make_market_response(1, days=("2026-01-14", "2026-01-14")),
        make_market_response(2, "time,Solar", f"{TEN},1", f"{ELEVEN},2"),
        make_market_response(3, "time,Solar", f"{ELEVEN},3", days=later_days),
        make_market_response(4, days=later_days, zone="B"),
        make_market_response(5, days=later_days, retrieved_at_utc=RETRIEVED_AT + HOUR),
    ]
    responses_df = read_table(
        spark, write_tables(tmp_path, market_responses=responses), "market_responses"
    )
    filtered_df = filter_responses_for_days(responses_df, DayRange(day, day))
    assert collect_sorted(filtered_df, "response_id") == [(2,), (3,)]
    assert "LessThanOrEqual(first_day,2026-01-15)" in get_query_plan(
        filtered_df
    ) and "PushedFilters: []" not in get_query_plan(filtered_df)
    land_market(responses_df, str(tmp_path), DayRange(day, day))
    assert landed(spark, tmp_path) == [(TEN_UTC, "Solar", 1)]


def test_parses_offsets_without_colon_and_fractional_seconds(spark):
    time_strings = ("10:00:00+0100", "11:00+01", "12:00:00.000+01:00", "12:00:00.25Z")
    body = [
        f"2026-01-15 {time_string},{value}"
        for value, time_string in enumerate(time_strings)
    ]
    parsed_times = [
        time
        for time, _, _ in decode_market_responses(
            spark, make_market_response(1, "time,Solar", *body)
        )
    ]
    assert parsed_times == [
        TEN_UTC,
        ELEVEN_UTC,
        at("2026-01-15 11:00"),
        at("2026-01-15 12:00:00.250"),
    ]


def test_stale_task_output_from_killed_run_is_not_committed(spark, tmp_path):
    response = make_market_response(1, "time,Solar", f"{TEN},1")
    land(spark, tmp_path / "model", response)
    stale_task_dir = (
        tmp_path / "lake/market_log.parquet/_temporary/0/task_1_0001_m_000000"
    )
    shutil.copytree(tmp_path / "model/market_log.parquet", stale_task_dir)
    land(spark, tmp_path / "lake", response)
    assert landed(spark, tmp_path / "lake") == [(TEN_UTC, "Solar", 1)]


def test_imported_history_is_not_overwritten(spark, tmp_path):
    LogTable(spark, str(tmp_path), MARKET).append(
        table(spark, "market_log", [make_market_log_row(FORECAST, "Solar", TEN_UTC, 1)])
    )
    land(
        spark,
        tmp_path,
        make_market_response(1, "time,Solar", f"{TEN},2", f"{ELEVEN},3"),
    )
    assert landed(spark, tmp_path) == [(TEN_UTC, "Solar", 1), (ELEVEN_UTC, "Solar", 3)]


def test_incremental_daily_runs_match_full_load(spark, tmp_path):
    response = make_market_response(
        1,
        "time,Solar",
        f"{TEN},1",
        "2026-01-16 00:00:00+01:00,2",
        days=("2026-01-15", "2026-01-16"),
    )
    land(spark, tmp_path, response, days=DayRange(last=date(2026, 1, 15)))
    assert landed(spark, tmp_path) == [(TEN_UTC, "Solar", 1)]
    land(spark, tmp_path, response, days=DayRange(first=date(2026, 1, 16)))
    assert landed(spark, tmp_path) == decode_market_responses(spark, response)


def test_wide_table_is_ingested_like_a_response(spark, tmp_path):
    rows = [
        ("A", TEN_UTC, 1e-5, 3, "n/e"),
        ("A", ELEVEN_UTC, float("nan"), None, " 4 "),
    ]
    wide_df = make_df(
        spark,
        "zone string, time timestamp_ntz, a double, b int, c string",
        rows + rows[:1],
    ).toDF(
        "zone",
        "valid_time_utc",
        "Hydro|Actual Aggregated",
        "Hydro|Actual Consumption",
        "Misc. gas|Actual Aggregated",
    )
    land_wide_table(wide_df, GENERATION, RETRIEVED_AT, str(tmp_path))
    assert landed(spark, tmp_path) == [
        (TEN_UTC, "Hydro", 1e-5 - 3),
        (ELEVEN_UTC, "Misc. gas", 4),
    ]
    with pytest.raises(ValueError, match="unknown dataset"):
        land_wide_table(wide_df, "generation", RETRIEVED_AT, str(tmp_path))


def test_invalid_responses_are_reported_and_not_written_to_log(spark, tmp_path):
    failed_response = make_market_response(
        1, "time,Solar", f"{TEN},1", error_text="timed out"
    )
    land(
        spark,
        tmp_path,
        failed_response,
        make_market_response(2, body=None),
        make_market_response(3, "<html>", "busy", "</html>"),
    )
    assert not (tmp_path / "market_log.parquet").exists()
    rejects_df = get_lake_reports(spark, str(tmp_path)).read("market_rejects")
    assert collect_sorted(rejects_df, "response_id", "reason", "lines_skipped") == [
        (1, "fetch failed", 0),
        (2, "no data lines", 0),
        (3, "no readable line", 2),
    ]
