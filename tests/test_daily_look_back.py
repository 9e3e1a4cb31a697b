"""A daily run reads only new partitions and their adjacent days, and still matches a full backtest.

The zones are synthetic. Files that a run must not read are overwritten with zeros during the test.
"""

import os
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, timedelta

import pytest

from gridtally import Learner
from gridtally.jobs.daily import schedule_new_days
from gridtally.jobs.ingest import land_market
from gridtally.jobs.marts import MartInputs, publish_candidate
from gridtally.jobs.outputs import OutputStore
from gridtally.names import FORECAST, GENERATION
from gridtally.operators.history import WindowExtent, feature_window_extents
from gridtally.operators.walk_forward import AUDIT_COLUMNS
from gridtally.sources.lake import MARKET, WEATHER, LogTable
from tests.support import (
    RETRIEVED_AT,
    WIND,
    assert_same_rows,
    make_market_response,
    collect_sorted,
    table,
    write_tables,
)
from tests.wind_farm import SETTINGS, combine_farms, make_wind_farm

FAST_SETTINGS = replace(
    SETTINGS,
    min_train_days=4,
    train_window_days=6,
    refit_days=10,
    learner=Learner(trees=5),
)


def day(offset):
    """Return the delivery date at a day offset (0 to 30) into the wind farm data."""
    return date(2026, 3, 10) + timedelta(days=offset)


class DailyJobHarness:
    """Loads wind farm rows into a lake incrementally and runs the daily job against it."""

    def __init__(self, spark, folder, farms, settings=FAST_SETTINGS):
        self.spark = spark
        self.folder = folder
        self.settings = settings
        self.lake = write_tables(
            folder / "the lake", weather_sites=farms["weather_sites"]
        )
        self.waiting = {
            MARKET.table: farms["market_log"],
            WEATHER.table: farms["weather_log"],
        }

    def land(self, predicate):
        for layout in (MARKET, WEATHER):
            rows = self.waiting[layout.table]
            LogTable(self.spark, self.lake, layout).append(
                table(self.spark, layout.table, list(filter(predicate, rows)))
            )
            self.waiting[layout.table] = [row for row in rows if not predicate(row)]

    def land_through(self, last_offset):
        self.land(lambda row: row["delivery_date"] <= day(last_offset))

    def run(self, **options):
        dirs = self.lake, f"{self.folder}/models", f"{self.folder}/out"
        return schedule_new_days(self.spark, *dirs, self.settings, **options)

    @contextmanager
    def only_readable(self, *day_offsets):
        readable_partitions = {f"delivery_date={day(offset)}" for offset in day_offsets}
        paths = [
            path
            for path in (self.folder / "the lake").rglob("part-*")
            if path.parent.name not in readable_partitions
        ]
        originals = {
            path: (path.read_bytes(), path.stat().st_mtime_ns) for path in paths
        }

        def rewrite_files(transform):
            for path, (content, mtime_ns) in originals.items():
                path.write_bytes(transform(content))
                os.utime(path, ns=(mtime_ns, mtime_ns))

        assert originals
        rewrite_files(lambda content: bytes(len(content)))
        yield
        rewrite_files(lambda content: content)

    def assert_equals_a_backtest(self, condition, **overrides):
        settings = replace(self.settings, **overrides)
        daily = OutputStore(self.spark, f"{self.folder}/out")
        backtest = OutputStore(self.spark)
        publish_candidate(
            MartInputs.read(self.spark, self.lake).mart(settings), backtest, settings
        )
        assert (
            not backtest.read("candidate_forecast")
            .filter(condition)
            .dropna(subset="candidate_mw")
            .isEmpty()
        )
        for name, columns in (
            ("candidate_forecast", "*"),
            ("training_audit", AUDIT_COLUMNS),
        ):
            assert_same_rows(
                *(
                    outputs.read(name).filter(condition).select(*columns)
                    for outputs in (daily, backtest)
                )
            )


def test_reads_only_adjacent_partitions_to_predict_and_training_window_to_refit(
    spark, tmp_path
):
    harness = DailyJobHarness(spark, tmp_path, make_wind_farm("A"))
    harness.land_through(23)
    harness.run()
    harness.land_through(24)
    with harness.only_readable(22, 23, 24):
        assert collect_sorted(
            harness.run().dropna().select("delivery_date", "fit_date").distinct()
        ) == [(day(24), day(15))]
    harness.land_through(25)
    with harness.only_readable(*range(17, 26)):
        assert collect_sorted(harness.run().dropna().select("fit_date").distinct()) == [
            (day(25),)
        ]
    with harness.only_readable():
        assert harness.run().isEmpty()
    harness.assert_equals_a_backtest(f"delivery_date = DATE '{day(25)}'")


def test_includes_late_rows_that_arrived_while_only_another_zone_had_new_days(
    spark, tmp_path
):
    farms = combine_farms(
        make_wind_farm("late"),
        make_wind_farm("steady"),
        make_wind_farm("no weather yet"),
    )
    outturn = [
        row
        for row in farms["market_log"]
        if (row["zone"], row["dataset"]) == ("late", GENERATION)
    ]
    restated = [
        row
        | {"value": 2 * row["value"], "retrieved_at_utc": RETRIEVED_AT + timedelta(1)}
        for row in outturn[:270]
    ]
    harness = DailyJobHarness(
        spark, tmp_path, farms | {"market_log": farms["market_log"] + restated}
    )

    def is_delayed(row):
        in_gap = (row["zone"], row["delivery_date"]) == ("late", day(12))
        return row["retrieved_at_utc"] > RETRIEVED_AT or (
            "site" in row and (in_gap or row["zone"] == "no weather yet")
        )

    harness.land(lambda row: row["delivery_date"] <= day(13) and not is_delayed(row))
    assert collect_sorted(harness.run().select("zone").distinct()) == [
        ("late",),
        ("steady",),
    ]
    harness.land(
        lambda row: row["delivery_date"]
        <= day({"late": 13, "steady": 14}.get(row["zone"], -1))
    )
    assert collect_sorted(harness.run().select("zone", "delivery_date").distinct()) == [
        ("steady", day(14))
    ]
    harness.land_through(16)
    harness.run()
    harness.assert_equals_a_backtest(
        f"delivery_date > DATE '{day(14)}' OR zone = 'no weather yet'"
    )


def test_finds_adjacent_rows_across_a_gap_with_a_half_hour_utc_offset(spark, tmp_path):
    def to_india_time_with_gap(rows, shift):
        for row in rows:
            time = row["valid_time_utc"] + shift
            if (
                not day(8)
                < (local_day := (time + timedelta(hours=5.5)).date())
                < day(12)
                or "site" in row
            ):
                yield row | {"valid_time_utc": time, "delivery_date": local_day}

    farm = make_wind_farm("A")
    farm["market_log"] = list(
        to_india_time_with_gap(farm["market_log"], timedelta(minutes=30))
    )
    farm["weather_log"] = list(
        to_india_time_with_gap(farm["weather_log"], timedelta(0))
    )
    settings = replace(
        FAST_SETTINGS, horizon="day_ahead", timezone="Asia/Kolkata", train_window_days=9
    )
    harness = DailyJobHarness(spark, tmp_path, farm, settings)
    harness.land_through(8)
    harness.run()
    harness.land_through(12)
    with harness.only_readable(*range(7, 13)):
        assert harness.run().filter("candidate_mw IS NOT NULL").count() == 24
    harness.assert_equals_a_backtest(f"delivery_date = DATE '{day(12)}'")


def test_site_change_invalidates_counts_and_withdrawn_day_is_not_left_pending(
    spark, tmp_path
):
    farm = make_wind_farm("A")
    harness = DailyJobHarness(spark, tmp_path, farm)
    harness.land_through(7)
    harness.run()

    write_tables(tmp_path / "the lake", weather_sites=farm["weather_sites"][:1])
    harness.land_through(8)
    for chunk, value in enumerate(("250", "")):
        lines = (f"time,{WIND}", f"{day(9)} 12:00:00+01:00,{value}")
        response = make_market_response(
            chunk, *lines, dataset=FORECAST, days=(str(day(9)),) * 2
        )
        land_market(table(spark, "market_responses", [response]), harness.lake)
    assert collect_sorted(harness.run().select("delivery_date").distinct()) == [
        (day(8),)
    ]
    audit_df = (
        OutputStore(spark, f"{tmp_path}/out")
        .read("training_audit")
        .filter(f"delivery_date >= DATE '{day(7)}'")
    )
    assert collect_sorted(audit_df, "delivery_date", "train_days") == [
        (day(7), 6),
        (day(8), 0),
    ]

    paths_before = set(tmp_path.rglob("*"))
    assert harness.run().isEmpty() and set(tmp_path.rglob("*")) == paths_before


@pytest.mark.parametrize(
    ("changes", "past", "future"),
    [
        ({}, WindowExtent(0, 86_400), WindowExtent(3, 0)),
        ({"horizon": "day_ahead"}, WindowExtent(3, 0), WindowExtent(0, 0)),
        (
            {"outturn_lag_hours": (2, 48), "neighbour_steps": (-5,)},
            WindowExtent(5, 172_800),
            WindowExtent(1, 0),
        ),
    ],
)
def test_window_extents_depend_on_feature_settings(changes, past, future):
    assert feature_window_extents(replace(SETTINGS, **changes)) == (past, future)
