"""Tests for settlement sign conventions, interval lengths, baseline schedules and reporting."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gridtally import DayRange
from gridtally.jobs.marts import settle_schedule
from gridtally.jobs.outputs import OutputStore
from gridtally.jobs.report import build_report
from gridtally.operators import reports
from gridtally.operators.intervals import latest_nominations, with_interval_hours
from gridtally.operators.schedules import with_baseline_schedules
from gridtally.plans import settlement
from tests.support import (
    HOUR,
    QUARTER_HOUR,
    at,
    make_interval_rows,
    collect_sorted,
    make_series_df,
    table,
    times,
)

INTERVAL_SCHEMA = (
    "interval_hours double, tso_forecast_mw double, actual_mw double, candidate_mw double, "
    "price_day_ahead double, price_long double, price_short double"
)

# Inputs: (actual MW, candidate MW, day-ahead price, long price, short price) for a 15-minute, 100 MW forecast.
# Expected: (forecast imbalance MWh, forecast settlement, forecast cost, candidate cost, savings).
SETTLEMENT_CASES = [
    ((108, None, 0, 50, 200), (2, 100, -100, None, None)),
    ((92, None, 0, 50, 200), (-2, -400, 400, None, None)),
    ((108, None, 0, -70, 10), (2, -140, 140, None, None)),
    ((100, None, 0, -70, 500), (0, 0, 0, None, None)),
    ((92, 92, 0, 50, 200), (-2, -400, 400, 0, 400)),
    ((92, 120, 0, 50, 200), (-2, -400, 400, 1400, -1000)),
    ((92, 60, 0, 50, 200), (-2, -400, 400, -400, 800)),
    ((92, None, 100, 50, 200), (-2, -400, 200, None, None)),
    ((92, None, 100, 100, 100), (-2, -200, 0, None, None)),
    ((92, 92, 100, None, 200), (-2, -400, 200, None, None)),
    ((None, 92, 100, 50, 200), (None, None, None, None, None)),
]


@pytest.fixture(scope="module")
def settled(spark, odd_dir):
    return settlement.settlement_mart(spark, odd_dir)


def test_interval_hours_extend_to_next_timestamp_across_gaps(spark):
    timestamps = [
        at("2026-01-15 21:00"),
        at("2026-01-15 22:00"),
        at("2026-01-15 22:15"),
        at("2026-01-25 22:15"),
    ]
    intervals_df = with_interval_hours(
        make_series_df(spark, "actual_mw double", [(ts, 1) for ts in timestamps])
    )
    assert [
        hours
        for _, hours in collect_sorted(intervals_df, "valid_time_utc", "interval_hours")
    ] == [1, 0.25, 240, 0.25]


@pytest.mark.parametrize(
    ("cap_gaps", "hours"), [(False, [1, 1, 48, 0.25]), (True, [1, 1, 1, 0.25])]
)
def test_settle_schedule_optionally_caps_gaps(spark, cap_gaps, hours):
    timestamps = [*times("2026-01-15 10:00", 3), at("2026-01-17 12:00")]
    outputs = OutputStore(spark)
    log_df = table(
        spark,
        "market_log",
        [
            row
            for ts in timestamps
            for row in make_interval_rows(ts, 100, 101, (50, 40, 90))
        ],
    )
    settled_df = settle_schedule(
        log_df,
        make_series_df(spark, "candidate_mw double", [(timestamps[0], 101)]),
        outputs,
        cap_gaps,
    )
    assert [
        duration
        for _, duration in collect_sorted(
            settled_df, "valid_time_utc", "interval_hours"
        )
    ] == hours
    totals = collect_sorted(
        outputs.read("settlement_summary"),
        "baseline_cost_eur",
        "scored_baseline_cost_eur",
        "savings_eur",
    )
    assert totals == [(10 * sum(hours), 10, 10)]
    assert collect_sorted(
        outputs.read("settlement_checks"), "check_name", "passed"
    ) == [("well_posed", True)]


def test_latest_nominations_keeps_last_submission_and_treats_null_as_withdrawal(spark):
    submissions = {
        "resubmitted": [(1, 9.0), (2, 5.0)],
        "tied": [(1, None), (1, -3.0)],
        "withdrawn": [(1, 9.0), (2, None)],
    }
    rows = [
        {
            "zone": zone,
            "submitted_at_utc": at("2026-01-14") + hour * HOUR,
            "nominated_mw": mw,
        }
        for zone, entries in submissions.items()
        for hour, mw in entries
    ]
    schedule_df = latest_nominations(table(spark, "nominations", rows))
    assert collect_sorted(schedule_df, "zone", "candidate_mw") == [
        ("resubmitted", 5),
        ("tied", -3),
        ("withdrawn", None),
    ]


def test_bias_window_bounds_are_inclusive(spark):
    start = at("2026-01-01")
    offsets = [
        0 * HOUR,
        2 * HOUR - QUARTER_HOUR,
        2 * HOUR,
        timedelta(days=90),
        timedelta(days=90) + QUARTER_HOUR,
    ]
    df = make_series_df(
        spark,
        "tso_forecast_mw double, actual_mw double",
        [(start + offset, 100, None if offset else 130) for offset in offsets],
    )
    baseline_rows = collect_sorted(
        with_baseline_schedules(df), "valid_time_utc", "shifted_mw", "persistence_mw"
    )
    assert [row[1:] for row in baseline_rows] == [
        (None, None),
        (None, None),
        (130, 130),
        (130, None),
        (None, None),
    ]


def test_persistence_baseline_lags_by_rows_unless_given_a_duration(spark):
    df = make_series_df(
        spark,
        "actual_mw double",
        [(ts, i) for i, ts in enumerate(times("2026-01-15", 10, QUARTER_HOUR))],
    )
    assert collect_sorted(
        reports.persistence_baseline(df), "actual_mw", "persistence_mw"
    )[-1] == (9, 7)
    assert collect_sorted(
        reports.persistence_baseline(df, 2 * HOUR), "actual_mw", "persistence_mw"
    )[-1] == (9, 1)


def test_shifting_schedule_changes_only_bias_term(settled):
    def get_cost_terms(shift_mw):
        report_df = reports.report_slice(
            reports.report_base(
                settled.withColumn("candidate_mw", col("candidate_mw") + shift_mw)
            )
        )
        return (
            reports.cost_decomposition(report_df)
            .filter("zone = 'A' AND schedule = 'candidate'")
            .first()
        )

    original = get_cost_terms(0)
    shifted = get_cost_terms(50)
    assert (shifted.covariance_term_eur, shifted.bias_mw) == pytest.approx(
        (original.covariance_term_eur, original.bias_mw - 50)
    )


def test_report_rerun_overwrites_tables_with_consistent_totals(
    spark, tmp_path, settled
):
    day = date(2026, 10, 25)
    outputs = OutputStore(spark, str(tmp_path))
    build_report(settled, str(tmp_path))
    build_report(
        settled.filter("zone = 'A'"), str(tmp_path), DayRange(day, day), ["pers"]
    )
    (kpi,), (daily,), (monthly,) = (
        outputs.read(f"report_{name}").collect() for name in ("kpi", "daily", "monthly")
    )
    assert (kpi.baseline, daily.delivery_date, monthly.month) == (
        "pers",
        day,
        "2026-10",
    )
    assert daily.cumulative_saved_m * 1e6 == pytest.approx(kpi.saved_eur)
    assert outputs.read("report_hourly").agg(F.sum("model_k") * 1e3).first()[
        0
    ] == pytest.approx(kpi.model_cost_eur)
    assert outputs.read("report_worst_intervals").count() == min(kpi.intervals, 20)
    assert outputs.read("report_coverage").first().days > 1


def test_unknown_baseline_is_rejected(settled):
    with pytest.raises(ValueError, match="unknown baselines"):
        reports.report_kpi(reports.report_base(settled), ["yesterday"])
