import math
from collections import defaultdict
from datetime import date
from random import Random

import pytest

from gridtally import DayRange
from gridtally.jobs.markets import explore_markets, scan_markets
from gridtally.jobs.outputs import OutputStore
from gridtally.names import GENERATION
from gridtally.operators import flows, generation, load
from gridtally.plans import markets
from tests.support import (
    HOUR,
    QUARTER_HOUR,
    at,
    make_df,
    make_interval_rows,
    make_market_log_row,
    collect_sorted,
    table,
    times,
    write_tables,
    make_zone_row,
)

NOON = at("2026-01-15 12:00")


@pytest.fixture(scope="module")
def heavy_tails(tmp_path_factory):
    """Return a directory of winter price data and each interval's (zone, local hour, price, absolute spread)."""
    rng, rows, ground_truth = Random(5), [], []
    for zone, count in (("large", 9000), ("small", 30), ("lone", 1)):
        for time in times("2025-11-01", count, QUARTER_HOUR):
            price = rng.randint(-50, 400)
            spread = int(rng.paretovariate(0.7))
            rows += make_interval_rows(
                time, prices=(price, price + spread, None), zone=zone
            )
            ground_truth.append((zone, (time.hour + 1) % 24, price, spread))
    return (
        write_tables(tmp_path_factory.mktemp("prices"), market_log=rows + rows[:500]),
        ground_truth,
    )


def assert_within_rank_error(estimate, values, quantile, relative_error):
    sorted_values, count = sorted(values), len(values)
    min_rank = math.floor((quantile - relative_error) * count)
    max_rank = math.ceil((quantile + relative_error) * count) + 1
    assert (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, count) - 1]
    )


def test_approx_quartiles_are_within_rank_error(spark, heavy_tails):
    data_dir, ground_truth = heavy_tails
    prices_by_group = defaultdict(list)
    for zone, hour, price, _ in ground_truth:
        prices_by_group["zone", zone, hour].append(price)
        prices_by_group["all", "*", hour].append(price)
    rows = markets.hourly_price_profile_approx(spark, data_dir).collect()
    assert {tuple(row[:3]): row.intervals for row in rows} == {
        key: len(prices) for key, prices in prices_by_group.items()
    }
    for row in rows:
        for estimate, quantile in ((row.q25, 0.25), (row.q50, 0.5), (row.q75, 0.75)):
            assert_within_rank_error(estimate, prices_by_group[row[:3]], quantile, 0.01)


def test_approx_spread_caps_are_within_rank_error(spark, heavy_tails):
    data_dir, ground_truth = heavy_tails
    rows = markets.spread_cap_approx(spark, data_dir).collect()
    assert sorted(row.zone for row in rows) == ["*", "large", "lone", "small"]
    for row in rows:
        spreads = [
            spread for zone, _, _, spread in ground_truth if row.zone in (zone, "*")
        ]
        assert (row.intervals, row.max_abs_spread) == (len(spreads), max(spreads))
        assert_within_rank_error(row.median_abs_spread, spreads, 0.5, 0.001)
        assert_within_rank_error(row.cap_abs_spread, spreads, 0.99, 0.001)


def test_market_scan_filters_by_zone_and_day_range(spark, tmp_path):
    prices_by_zone = {
        "short": (100, 90, 140),
        "long": (100, 40, 110),
        "even": (100, 58, 158),
        "flat": (100, 100, 100),
        "other": (1, 0, 2),
    }
    rows = [
        row
        for zone, prices in prices_by_zone.items()
        for row in make_interval_rows(NOON, prices=prices, zone=zone)
    ]
    data_dir = write_tables(
        tmp_path,
        market_log=rows
        + make_interval_rows(NOON + 24 * HOUR, prices=(999, 0, 0), zone="short"),
    )
    scan_df = scan_markets(
        spark,
        data_dir,
        ["short", "long", "even", "flat", "unknown"],
        DayRange(last=date(2026, 1, 15)),
    )
    assert collect_sorted(scan_df, "zone", "intervals", "verdict") == [
        ("even", 1, "symmetric"),
        ("flat", 1, None),
        ("long", 1, "LONG punished"),
        ("short", 1, "SHORT punished"),
        ("unknown", 0, None),
    ]


def test_generation_mix_fills_gaps_and_groups_remainder_as_other(spark):
    mw_by_technology = {"Other": 50, "Wind": 20, "Gas": 20, "Storage": -5}
    rows = [
        make_market_log_row(GENERATION, name, NOON, mw)
        for name, mw in mw_by_technology.items()
    ] + [make_market_log_row(GENERATION, "Storage", NOON + HOUR, 2)]
    log_df = table(spark, "market_log", rows)
    mix_df = generation.generation_mix(
        log_df, generation.generation_means(log_df), size=2
    )
    assert [
        row[1:] for row in collect_sorted(mix_df, "valid_time_utc", "category", "mw")
    ] == [("Gas", 20), ("Other", 65), ("Gas", 0), ("Other", 2)]


def test_merit_order_bins_include_their_upper_edge(spark):
    loads = [("spread", gw) for gw in (0, 0.1, 0.1 + 0.2, 0.31, 1.2)] + [
        ("flat", 4),
        ("flat", 4),
    ]
    residual_df = make_df(
        spark,
        "zone string, residual_gw double, price double, valid_time_utc timestamp_ntz",
        [(*row, 1, NOON) for row in loads],
    )
    assert collect_sorted(
        load.merit_order_curve(residual_df), "zone", "bin_no", "intervals"
    ) == [
        ("flat", 1, 2),
        ("spread", 1, 2),
        ("spread", 3, 1),
        ("spread", 4, 1),
        ("spread", 12, 1),
    ]


def test_sign_flips_treat_zero_as_distinct_sign(spark):
    rows = [
        ("A", time, gw)
        for time, gw in zip(
            times("2026-01-01", 6, 500 * HOUR), [1, 2, 0, -1, -3, 4], strict=True
        )
    ]
    flips_df = flows.sign_flips(
        make_df(spark, "zone string, valid_time_utc timestamp_ntz, net_gw double", rows)
    )
    assert [
        count for _, count in collect_sorted(flips_df, "valid_time_utc", "flips_so_far")
    ] == [0, 0, 1, 2, 2, 3]


def test_explore_markets_handles_missing_datasets(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        bidding_zones=[make_zone_row("A")],
        market_log=make_interval_rows(NOON, prices=(70, None, None)),
    )
    overview_df = explore_markets(spark, data_dir, f"{tmp_path}/out")
    assert collect_sorted(overview_df) == [("A", 10, 70, None, None, 0, 0, 0, None)]
    outputs = OutputStore(spark, f"{tmp_path}/out")
    assert outputs.read("coverage_matrix").filter("status = 'empty'").count() == 9
    assert outputs.read("merit_order_curve").isEmpty()
