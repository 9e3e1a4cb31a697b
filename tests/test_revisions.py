from datetime import timedelta
from gridtally.names import GENERATION
from gridtally.operators import revisions
from gridtally.operators.intervals import market_intervals
from tests.support import (
    RETRIEVED_AT,
    HOUR,
    WIND,
    assert_same_rows,
    at,
    make_interval_rows,
    make_market_log_row,
    collect_sorted,
    table,
)

NOON = at("2026-01-15 12:00")
ONE_MICROSECOND = timedelta(microseconds=1)


def outturn(spark, *rows):
    return table(
        spark,
        "market_log",
        [make_market_log_row(GENERATION, WIND, *row) for row in rows],
    )


def test_latest_revision_keeps_latest_retrieval_and_breaks_ties_by_larger_value(spark):
    latest_df = revisions.latest_revision(
        outturn(
            spark,
            (NOON, 9, RETRIEVED_AT),
            (NOON, 2, RETRIEVED_AT + ONE_MICROSECOND),
            (NOON, 3, RETRIEVED_AT + ONE_MICROSECOND),
        )
    )
    assert collect_sorted(latest_df, "value", "retrieved_at_utc") == [
        (3, RETRIEVED_AT + ONE_MICROSECOND)
    ]
    assert_same_rows(revisions.latest_revision(latest_df), latest_df)


def test_snapshot_includes_as_of_timestamp_and_excludes_later_revisions(spark):
    log_df = outturn(
        spark,
        (NOON, 1, RETRIEVED_AT - HOUR),
        (NOON, 2, RETRIEVED_AT),
        (NOON, 3, RETRIEVED_AT + ONE_MICROSECOND),
    )
    assert collect_sorted(revisions.as_of_snapshot(log_df, RETRIEVED_AT), "value") == [
        (2,)
    ]


def test_monthly_replay_includes_retrieval_at_exact_month_start(spark):
    log_df = outturn(
        spark,
        (NOON, 1, at("2026-02-01")),
        (NOON, 2, at("2026-04-01")),
        (NOON, 1, at("2026-05-01") + ONE_MICROSECOND),
    )
    assert collect_sorted(
        revisions.monthly_replay(log_df),
        "as_of_utc",
        "mean_value",
        "intervals_changed_since",
    ) == [
        (at("2026-03-01"), 1, 0),
        (at("2026-04-01"), 2, 1),
        (at("2026-05-01"), 2, 1),
        (at("2026-06-01"), 1, 0),
    ]


def test_known_outturn_must_be_both_old_enough_and_already_retrieved(spark):
    forecasts_df = table(
        spark,
        "market_log",
        [
            row
            for hours in (1, 2, 3, 2000)
            for row in make_interval_rows(NOON + hours * HOUR, 1)
        ],
    )
    log_df = forecasts_df.union(
        outturn(
            spark,
            (NOON, 10, NOON),
            (NOON, 14, NOON + HOUR + ONE_MICROSECOND),
            (NOON + HOUR, 20, NOON + 5 * HOUR),
        )
    )
    known_rows = collect_sorted(
        revisions.outturn_known_at_deadline(log_df),
        "valid_time_utc",
        "known_actual_mw",
        "age_hours",
        "restated_by_mw",
    )
    assert [row[1:] for row in known_rows] == [
        (None, None, None),
        (10, 2, 4),
        (14, 3, 0),
        (20, 1999, 0),
    ]
