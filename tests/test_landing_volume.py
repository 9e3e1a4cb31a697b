"""Weather ingestion shuffles each row's issue time as an offset instead of a full timestamp."""

from gridtally.sources.lake import WEATHER, LogTable
from tests.support import (
    HOUR,
    assert_same_rows,
    make_single_file_df,
    get_query_plan,
    times,
    make_weather_row,
)
from tests.volume import written_tables


def test_issue_times_are_shuffled_as_offsets_and_stored_losslessly(spark, tmp_path):
    rows = [make_weather_row(time, 1) for time in times("2026-03-07", 600, HOUR / 7)]
    rows += [rows[0] | {"valid_time_utc": None}, rows[1] | {"issue_time_utc": None}]
    input_df = make_single_file_df(spark, "weather_log", rows)
    log = LogTable(spark, str(tmp_path), WEATHER)
    with written_tables(spark) as written_dfs:
        log.append(input_df)
    assert (
        "- issue_time_utc) AS issue_time_utc"
        in get_query_plan(written_dfs[0]).split(") Exchange")[0]
    )
    assert_same_rows(log.scan().select(input_df.columns), input_df)
