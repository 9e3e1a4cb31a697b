"""Tests for the physical plan properties that queries need in order to scale on a large cluster."""

import re
from datetime import date

import pytest

from gridtally import DayRange
from gridtally.jobs.markets import read_market_tables
from gridtally.jobs.marts import MartInputs
from gridtally.names import SERIES
from gridtally.operators import checks, verdicts
from gridtally.operators.timeline import with_row_offsets
from gridtally.plans.catalog import discover_queries
from gridtally.sources.inputs import read_table
from gridtally.sources.scratch import materialize
from tests.support import get_query_plan, without_broadcast

QUERIES = discover_queries() | {
    # The catalog query writes out its result, which would hide the plan that computes it.
    "check_leakage": lambda spark, data_dir: checks.check_leakage(
        MartInputs.read(spark, data_dir).mart()
    )
}

# These queries are fully lazy, so their whole plan is visible. Together they cover every read-only operator.
LAZY_QUERIES = """
    as_of_monthly_replay border_flow_means capacity_factor check_day_length check_leakage check_no_trivial_winner
    check_sites_in_zone coverage_matrix delivery_calendar feature_matrix feature_matrix_day_ahead generation_mix
    hourly_price_profile_approx ingest_summary largest_outages market_scan net_position outage_by_type
    outturn_known_at_deadline report_daily_savings report_worst_intervals resettlement_by_day residual_load
    restatement_audit series_resolution unit_savings weather_freshest_legal weather_lead_summary
""".split()


@pytest.fixture
def plan(spark, odd_dir):
    """Return a function that gets a named query's physical plan with automatic broadcast joins disabled."""
    return lambda name: get_query_plan(QUERIES[name](without_broadcast(spark), odd_dir))


def count_table_scans(plan_text, table_name):
    return len(re.findall(rf"Location: .*{table_name}", plan_text))


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_cartesian_product_broadcast_python_udf_or_single_partition(
    plan, name
):
    plan_text = plan(name)
    assert not re.search("CartesianProduct|Broadcast|EvalPython", plan_text)
    assert "SinglePartition" not in plan_text.split("===== Subqueries")[0]


def test_scan_applies_dataset_filter_pushdown_and_column_pruning(plan):
    plan_text = plan("price_summary")
    assert (
        "EqualTo(dataset,day_ahead_price)" in plan_text
        and "delivery_date" not in plan_text
    )


def test_unused_joins_are_eliminated(plan):
    assert "Join" not in plan("outturn_features")


@pytest.mark.parametrize("name", ["outturn_features", "causal_bias_shift"])
def test_lookback_windows_are_partitioned_by_block(plan, name):
    window_specs = re.findall(r"windowspecdefinition\(([^(]*)", plan(name))
    assert window_specs and all("_block" in spec for spec in window_specs)


@pytest.mark.parametrize(
    "name", ["largest_outages", "report_worst_intervals", "weather_freshest_legal"]
)
def test_top_n_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan(name))


def test_mart_scans_weather_log_twice(spark, odd_dir):
    assert (
        count_table_scans(
            get_query_plan(MartInputs.read(without_broadcast(spark), odd_dir).mart()),
            "weather_log",
        )
        == 2
    )


def test_check_suite_scans_mart_twice(spark, odd_dir):
    session = without_broadcast(spark)
    inputs = MartInputs.read(session, odd_dir)
    mart_df = materialize(inputs.mart(), "mart")
    suite_df = verdicts.check_suite(
        mart_df, inputs.sites, read_table(session, odd_dir, "bidding_zones")
    )
    assert (
        count_table_scans(get_query_plan(suite_df), "mart-"),
        count_table_scans(get_query_plan(verdicts.run_mart_checks(mart_df)), "mart-"),
    ) == (2, 1)


def test_row_offsets_shuffle_all_rows_once(spark, odd_dir):
    shifted_df = with_row_offsets(
        read_table(spark, odd_dir, "nominations"),
        SERIES,
        {"before": ("nominated_mw", -1)},
    )
    shifted_df.collect()
    final_plan = get_query_plan(shifted_df).split("== Initial Plan ==")[0]
    assert (
        final_plan.count("Scan parquet") == 1
        and final_plan.count("ReusedExchange") == 1
    )


def test_read_market_tables_pushes_down_zone_and_date_filters(spark, odd_dir):
    tables = read_market_tables(
        spark, odd_dir, ["A"], DayRange(date(2026, 10, 25), date(2026, 10, 25))
    )
    for name, df in tables.items():
        (pushed_filters,) = re.findall("PushedFilters: (.*)", get_query_plan(df))
        assert "EqualTo(zone,A)" in pushed_filters and (
            "2026-" in pushed_filters or name == "bidding_zones"
        )
