"""Check that the restatement audit shuffles one row per day and retrieval."""

from gridtally.names import GENERATION
from gridtally.operators.revisions import restatement_audit
from tests.support import (
    RETRIEVED_AT,
    HOUR,
    WIND,
    make_market_log_row,
    make_single_file_df,
    collect_sorted,
    get_shuffle_row_counts,
    times,
)


def test_compares_retrievals_by_day_including_partial_retrievals(spark):
    hours = times("2026-03-01", 240)
    retrievals = [(hours, 1), (hours[:5], 3), (hours[3:8], 1), (hours[20:21], 6)]
    rows = [
        make_market_log_row(GENERATION, WIND, time, value, RETRIEVED_AT + index * HOUR)
        for index, (valid_times, value) in enumerate(retrievals)
        for time in valid_times
    ]
    audit = restatement_audit(make_single_file_df(spark, "market_log", rows))
    assert get_shuffle_row_counts(audit)[0] == 13
    metric_columns = (
        "intervals",
        "intervals_refetched",
        "intervals_restated",
        "restatements",
        "max_abs_change",
    )
    assert collect_sorted(audit, *metric_columns) == [(240, 9, 6, 8, 5)]
