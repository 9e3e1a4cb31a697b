"""Merging the latest values shuffles one row per day instead of per value, and excludes unchanged days from joins."""

from random import Random

from gridtally.names import GENERATION
from gridtally.operators.revisions import (
    latest_revision,
    newer_revisions,
    with_merge_outcome,
)
from gridtally.sources.scratch import materialize
from tests.support import (
    RETRIEVED_AT,
    HOUR,
    WIND,
    make_market_log_row,
    make_single_file_df,
    collect_sorted,
    get_shuffle_row_counts,
    table,
    times,
    without_broadcast,
)

HOURS = times("2026-03-01", 480)


def test_latest_revision_shuffles_one_row_per_day(spark):
    log_df = make_single_file_df(
        spark,
        "market_log",
        [make_market_log_row(GENERATION, WIND, time, 1) for time in HOURS],
    )
    assert get_shuffle_row_counts(latest_revision(log_df))[0] == 20


def test_latest_revision_matches_brute_force_for_arbitrary_timestamps(spark):
    rng = Random(0)
    timestamps = (
        times("2026-03-07", 90)
        + times("2026-03-07", 90, HOUR / 7)
        + times("1969-12-31 20:59:59.5", 9)
    )
    rows = [
        (
            rng.choice(timestamps),
            rng.randrange(4),
            RETRIEVED_AT + rng.randrange(3) * HOUR,
        )
        for _ in range(500)
    ]
    latest_by_time = {
        row[0]: row for row in sorted(rows, key=lambda row: (row[2], row[1]))
    }
    log_df = table(
        spark,
        "market_log",
        [make_market_log_row(GENERATION, WIND, *row) for row in rows],
    )
    assert collect_sorted(
        latest_revision(log_df), "valid_time_utc", "value", "retrieved_at_utc"
    ) == sorted(latest_by_time.values())


def test_merge_joins_stored_rows_only_for_changed_days(spark):
    session = without_broadcast(spark)
    stored_df = materialize(
        table(
            session,
            "market_log",
            [make_market_log_row(GENERATION, WIND, time, 1) for time in HOURS],
        ),
        "stored",
    )
    changes_df = newer_revisions(
        table(
            session, "market_log", [make_market_log_row(GENERATION, WIND, HOURS[30], 2)]
        ),
        stored_df,
    )
    assert get_shuffle_row_counts(changes_df)[0] == 24
    merged_df = with_merge_outcome(stored_df, materialize(changes_df, "changes"))
    assert get_shuffle_row_counts(merged_df)[0] == 24
    assert collect_sorted(merged_df, "outcome") == [("kept",)] * 479 + [("updated",)]
