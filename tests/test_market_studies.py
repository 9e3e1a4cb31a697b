"""Tests for target screening, forecast error drivers and the outage timeline, using synthetic market data."""

from datetime import date, datetime, timedelta
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from gridtally import DayRange, Selection
from gridtally.jobs.markets import screen_targets
from gridtally.jobs.outputs import OutputStore
from gridtally.operators.error_drivers import error_by_band
from gridtally.operators.outages import outage_timeline
from gridtally.operators.overlay import aggregate_overlapping_spans
from tests.support import (
    HOUR,
    WIND,
    at,
    make_df,
    make_interval_rows,
    collect_single_row,
    get_query_plan,
    collect_sorted,
    make_series_df,
    table,
    times,
    write_tables,
)

SPAN_SCHEMA = "key string, from_utc timestamp_ntz, to_utc timestamp_ntz, total double, peak double"


def test_screening_assigns_first_matching_status_and_rerun_overwrites_shortlist(
    spark, tmp_path
):
    def make_market_rows(zone, actuals, spreads):
        prices = [
            (50, 50 - spread, 60) if spread else (None,) * 3 for spread in spreads
        ]
        intervals = zip(
            times("2026-01-31 21:00", 4), (100, 200, 300, 400), actuals, prices
        )
        return [
            row
            for interval in intervals
            for row in make_interval_rows(*interval, zone=zone)
        ]

    actuals_near_forecast = (110, 210, 310, 390)
    zones = {
        "suitable": (actuals_near_forecast, (10, 10, 30, 30)),
        "not_comparable": ((None,) * 4, (None,) * 4),
        "unpriced": (actuals_near_forecast, (None,) * 4),
        "degenerate": (actuals_near_forecast, (-10,) * 4),
        "zero_wins": ((140, 200, 300, 400), (9, -2, -2, -2)),
    }
    lake_dir = write_tables(
        tmp_path / "lake",
        market_log=[
            row for name in zones for row in make_market_rows(name, *zones[name])
        ],
    )
    outputs = OutputStore(spark, f"{tmp_path}/out")
    screening_df = screen_targets(spark, lake_dir, f"{tmp_path}/out")
    assert collect_sorted(screening_df, "zone", "status") == [
        (name, name) for name in sorted(zones)
    ]
    target = collect_single_row(
        Selection.from_table(outputs.read("target_shortlist")).keep(screening_df)
    )
    assert [target[name] for name in ("tso_cost_eur", "zero_cost_eur", "regime")] == [
        425,
        15_425,
        "dual",
    ]
    assert [
        target[name] for name in ("min_monthly_tau", "tau", "max_monthly_tau")
    ] == pytest.approx([0.5, 2 / 3, 0.75])

    january_df = screen_targets(
        spark,
        lake_dir,
        f"{tmp_path}/out",
        ["degenerate"],
        DayRange(last=date(2026, 1, 31)),
    )
    assert collect_sorted(january_df, "zone", "technology", "mean_actual_mw") == [
        ("degenerate", WIND, 160)
    ]
    assert outputs.read("target_shortlist").isEmpty()


def test_error_bands_group_ties_and_exclude_nulls(spark):
    ramps = [0, 0, 1e-12, 0, 4, 10, None]
    costs = [1, None, 2, 3, None, 5, 100]
    rows = list(
        zip(times("2026-01-15 10:00", 7), ramps, [2, -2, 4, -8, 1, -3, 50], costs)
    )
    bands_df = error_by_band(
        make_series_df(spark, "ramp double, error_mw double, cost_eur double", rows),
        ["ramp"],
    )
    assert collect_sorted(
        bands_df, "band", "intervals", "mae_mw", "bias_mw", "cost_eur"
    ) == [
        (1, 4, 4, -1, 6),
        (4, 1, 1, 1, None),
        (5, 1, 3, -3, 5),
    ]


def test_outage_timeline_counts_each_unit_once_using_largest_active_notice(spark):
    def at_hour(offset):
        return None if offset is None else at("2026-01-15") + offset * HOUR

    notices = [
        ("Block 1", 0, 4, "100"),
        ("Block 1", 1, 2, "300"),
        ("block 1", 2, 4, "-5"),
        (None, 6, None, "10"),
        (None, 6, None, "10"),
        ("Block 2", 3, 3, "999"),
        ("Block 2", 5, 7, "n/a"),
    ]
    rows = [
        {
            "notice_id": notice_id,
            "zone": "A",
            "plant_type": "Gas",
            "production_resource_name": unit,
            "avail_qty": "0",
        }
        | {
            "start_utc": at_hour(start),
            "end_utc": at_hour(end),
            "nominal_power": lost_mw,
        }
        for notice_id, (unit, start, end, lost_mw) in enumerate(notices)
    ]
    assert collect_sorted(
        outage_timeline(table(spark, "outage_notices", rows)).drop("zone", "plant_type")
    ) == [
        (at_hour(0), at_hour(1), 1, 1, 100, 100),
        (at_hour(1), at_hour(2), 2, 1, 300, 400),
        (at_hour(2), at_hour(4), 2, 2, 95, 95),
        (at_hour(6), None, 2, 2, 20, 20),
    ]
    assert outage_timeline(table(spark, "outage_notices", [])).isEmpty()


def test_span_aggregation_matches_brute_force_on_random_spans(spark):
    rng = Random(0)
    spans = [("b", datetime(2026, 1, 1), datetime.max, 1.0, 1.0)]
    for _ in range(400):
        start = datetime(2026, 1, 1) + timedelta(days=rng.randrange(300))
        end = (
            None
            if rng.random() < 0.01
            else start + timedelta(days=rng.choice((1, 2, 5, 90)))
        )
        spans.append(
            (
                rng.choice("aaaaaaaabc"),
                start,
                end,
                rng.choice((1.0, -3.0, 2.0**80)),
                rng.random(),
            )
        )
    expected = []
    for key in "abc":
        key_spans = [span for span in spans if span[0] == key]
        for start, end in pairwise(
            [
                *sorted(
                    {
                        boundary
                        for span in key_spans
                        for boundary in span[1:3]
                        if boundary
                    }
                ),
                None,
            ]
        ):
            if active_spans := [
                span
                for span in key_spans
                if span[1] <= start and (not span[2] or start < span[2])
            ]:
                expected.append(
                    (
                        key,
                        start,
                        end,
                        sum(span[3] for span in active_spans),
                        max(span[4] for span in active_spans),
                    )
                )
    assert (
        collect_sorted(
            aggregate_overlapping_spans(
                make_df(spark, SPAN_SCHEMA, spans),
                ["key"],
                {"total": F.sum, "peak": F.max},
            )
        )
        == expected
    )


def test_span_aggregation_handles_20k_nested_spans_without_quadratic_join(spark):
    def at_minute(offset):
        return expr(
            f"TIMESTAMP_NTZ '2026-01-01' + make_dt_interval(0, 0, int({offset}))"
        )

    bounds = (
        at_minute("-id - 1").alias("from_utc"),
        at_minute("id + 1").alias("to_utc"),
    )
    spans_df = spark.range(20_000).select(
        lit("hot").alias("key"), *bounds, lit(1).alias("depth")
    )
    segments_df = aggregate_overlapping_spans(spans_df, ["key"], {"depth": F.sum})
    assert tuple(
        segments_df.agg(count("*"), F.max("depth"), F.sum("depth")).first()
    ) == (39_999, 20_000, 20_000**2)


def test_span_aggregation_does_not_broadcast_small_inputs(spark):
    spans = [
        ("a", datetime(2026, 1, day), datetime(2026, 2, day), 1.0, 1.0)
        for day in range(1, 9)
    ]
    segments_df = aggregate_overlapping_spans(
        make_df(spark, SPAN_SCHEMA, spans), ["key"], {"total": F.sum}
    )
    assert len(segments_df.collect()) == 15
    assert "Broadcast" not in get_query_plan(segments_df)
