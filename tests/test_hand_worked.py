"""Small test cases with hand-computed expected values, covering ties, nulls and boundaries."""

from datetime import date

import pytest

from gridtally.names import DAY_AHEAD_PRICE, FORECAST, GENERATION, IMBALANCE_PRICE
from gridtally.operators import (
    coverage,
    features,
    flows,
    generation,
    intervals,
    joins,
    load,
    market_payloads,
    mart,
    outages,
    prices,
    reports,
    revisions,
    weather_payloads,
)
from gridtally.sources.schemas import SCHEMAS
from tests.support import (
    RETRIEVED_AT,
    HOUR,
    WIND,
    at,
    make_df,
    make_interval_rows,
    make_market_log_row,
    make_market_response,
    collect_sorted,
    make_series_df,
    make_site_row,
    table,
    times,
    make_weather_response,
)

T0, T1, T2, T3 = times("2026-01-15 10:00", 4)
# The last hour of January and the first of February in market time, both on 31 January in UTC.
JANUARY, FEBRUARY = times("2026-01-31 22:00", 2)


def assert_rows(df, columns, *expected):
    actual = [
        tuple(round(x, 9) if isinstance(x, float) else x for x in row)
        for row in collect_sorted(df, *columns.split())
    ]
    assert actual == list(expected)


@pytest.fixture
def given(spark):
    """Return a factory that builds an input table from a subset of its columns. The zone defaults to A."""

    def make_table(name, columns, *rows):
        assert set(columns.split()) <= set(SCHEMAS[name])
        return table(
            spark,
            name,
            [
                {"zone": "A"} | dict(zip(columns.split(), row, strict=True))
                for row in rows
            ],
        )

    return make_table


@pytest.fixture
def market(spark):
    return lambda *rows: table(
        spark, "market_log", [make_market_log_row(*row) for row in rows]
    )


@pytest.fixture
def priced(spark):
    """Return a factory that builds a market log from (time, day-ahead, long, short) price tuples."""
    return lambda *rows: table(
        spark,
        "market_log",
        [x for time, *values in rows for x in make_interval_rows(time, prices=values)],
    )


@pytest.fixture
def notices(given):
    return given(
        "outage_notices",
        "notice_id plant_type businesstype nominal_power avail_qty",
        (1, "Gas", "A53", " 500 ", "0"),
        (2, "Gas", "A53", "1e3", "500"),
        (3, "Coal", "A54", "100", "350"),
        (4, "Coal", None, "12 MW", "0"),
        (5, None, "a53", "80", "80"),
    )


@pytest.fixture
def exchanges(given):
    return given(
        "border_flows",
        "border direction valid_time_utc mw",
        ("X", "export", T0, 300),
        ("X", "export", T0, 300),
        ("X", "import", T0, 100),
        ("Y", "import", T0, 200),
        ("X", "export", T1, None),
        ("Y", "export", T1, 400),
        ("Z", "import", T2, 100),
        ("sum", "export", T3, 999),
    )


@pytest.fixture
def report_rows(spark):
    """Return report rows with candidate costs of 100, 100, null and -60. The first two inputs only feed the persistence baseline."""
    schema = "interval_hours double, actual_mw double, tso_forecast_mw double, candidate_mw double"
    rows = [
        (T0, 1, 100, 0, 0, 50, 40),
        (T1, 1, 100, 0, 0, 50, 40),
        (JANUARY, 1, 110, 90, 100, 50, 40),
        (FEBRUARY, 0.5, 120, 80, 110, 50, 30),
        (FEBRUARY + HOUR, 1, 130, 0, 0, 50, None),
        (FEBRUARY + 2 * HOUR, 1, 140, 140, 130, 50, 56),
    ]
    settled_df = make_series_df(
        spark, f"{schema}, price_day_ahead double, price_long double", rows
    )
    return reports.report_slice(reports.report_base(settled_df))


def test_outage_kinds_and_lost_capacity(notices):
    assert_rows(
        outages.normalise_outages(notices),
        "notice_id kind lost_mw",
        (1, "Planned maintenance", 500),
        (2, "Planned maintenance", 500),
        (3, "Unplanned outage", -250),
        (4, "Unspecified", None),
        (5, "a53", 0),
    )


def test_outages_by_type_are_zero_filled_and_skip_nulls(notices):
    assert_rows(
        outages.outage_by_type(notices),
        "plant_type kind notices lost_gw plant_total_gw",
        ("Coal", "Planned maintenance", 0, 0, -0.25),
        ("Coal", "Unplanned outage", 1, -0.25, -0.25),
        ("Gas", "Planned maintenance", 2, 1, 1),
        ("Gas", "Unplanned outage", 0, 0, 1),
    )


def test_largest_outages_break_ties_by_id_and_sort_nulls_last(notices):
    assert_rows(
        outages.largest_outages(notices, 4),
        "outage_rank notice_id",
        (1, 1),
        (2, 2),
        (3, 5),
        (4, 3),
    )


def test_net_flows_zero_fill_missing_direction_and_deduplicate(exchanges):
    net_df = flows.net_flows(exchanges).filter("border IN ('X', 'Y')")
    assert_rows(
        net_df,
        "border valid_time_utc net_mw",
        ("X", T0, 200),
        ("X", T1, 0),
        ("Y", T0, -200),
        ("Y", T1, 400),
    )


def test_border_means_average_over_all_timestamps_and_break_ties_by_name(exchanges):
    means_df = flows.border_flow_means(exchanges)
    expected = [("X", 4, 0.05, 2), ("Y", 4, 0.05, 3), ("Z", 4, -0.025, 1)]
    assert_rows(means_df, "border intervals mean_net_export_gw flow_rank", *expected)


def test_net_position_ignores_source_total_rows(exchanges):
    assert_rows(
        flows.net_position(exchanges),
        "valid_time_utc net_gw",
        (T0, 0),
        (T1, 0.4),
        (T2, -0.1),
        (T3, 0),
    )


def test_align_series_keeps_only_timestamps_with_values_in_every_series(spark):
    def make_series(name, *rows):
        return make_df(
            spark,
            f"zone string, valid_time_utc timestamp_ntz, {name} double",
            list(rows),
        )

    left_df = make_series(
        "a", ("A", T0, 0), ("A", T1, None), ("A", T2, 3), ("A", T3, 4)
    )
    right_df = make_series(
        "b", ("A", T0, 0), ("A", T1, 6), ("B", T2, 7), ("A", T3 + HOUR / 3600, 8)
    )
    assert_rows(joins.align_series(left_df, right_df), "valid_time_utc a b", (T0, 0, 0))


def test_capacity_factors_use_the_first_snapshot_and_require_over_200_mw(given, market):
    log_df = market(
        *[
            (GENERATION, name, T0, 100)
            for name in ("Gas", "Oil", "Solar", "Coal", "Peat")
        ]
    )
    snapshots = [
        ("Gas", T0, 400),
        ("Gas", T1, 800),
        ("Oil", T0, 400),
        ("Solar", T0, 200),
        ("Coal", T0, None),
    ]
    capacity_df = given(
        "installed_capacity",
        "technology valid_time_utc installed_mw",
        *snapshots,
        ("Peat", T1, 900),
    )
    factors_df = generation.capacity_factor(
        generation.generation_means(log_df), capacity_df
    )
    assert_rows(
        factors_df,
        "technology installed_gw capacity_factor",
        ("Gas", 0.4, 0.25),
        ("Oil", 0.4, 0.25),
    )


def test_technology_forecast_error_zero_fills_gaps_in_the_time_grid(market):
    log_df = market(
        (GENERATION, "Solar", T0, 300),
        (GENERATION, "Solar", T0, 200),
        (GENERATION, "Gas", T1, 1),
        *[
            (FORECAST, name, time, 100)
            for name in ("Solar", WIND)
            for time in (T0, T1, T2)
        ],
    )
    errors_df = generation.technology_forecast_error(log_df)
    assert_rows(
        errors_df, "technology intervals mae_gw bias_gw", ("Solar", 2, 0.15, 0.05)
    )


def test_residual_load_requires_load_generation_and_price(given, market):
    log_df = market(
        (GENERATION, "Solar", T0, 700),
        (GENERATION, WIND, T0, 800),
        *[(GENERATION, "Gas", time, 50) for time in (T1, T2)],
        *[
            (DAY_AHEAD_PRICE, DAY_AHEAD_PRICE, time, price)
            for time in (T0, T1, T2, T3)
            for price in (10, 20)
        ],
    )
    readings = [(T0, 1000), (T0, 1000), (T1, 0), (T2, None), (T3, 9)]
    residual_df = load.residual_load(
        log_df, given("load_readings", "valid_time_utc actual_load", *readings)
    )
    assert_rows(
        residual_df,
        "local_hour renewable_mw residual_gw price",
        (11, 1500, -0.5, 20),
        (12, 0, 0, 20),
    )


def test_zero_load_is_included_in_bias_but_excluded_from_mape(given):
    rows = [
        (T0, 1000, 900),
        (T0, 1000, 900),
        (T1, 0, 300),
        (T2, None, 5),
        (T3, 5, None),
    ]
    readings_df = given(
        "load_readings", "valid_time_utc actual_load forecast_load", *rows
    )
    assert_rows(
        load.load_forecast_error(readings_df),
        "intervals mape_pct bias_gw",
        (2, 10, -0.1),
    )


def test_price_correlation_requires_two_rows_and_nonzero_variance(spark):
    rows = [
        ("A", 1, 1),
        ("A", 2, 3),
        ("A", 3, 2),
        ("flat", 1, 5),
        ("flat", 2, 5),
        ("single", 1, 1),
    ]
    corr_df = load.residual_price_corr(
        make_df(spark, "zone string, residual_gw double, price double", rows)
    )
    columns = "zone aligned_intervals residual_price_corr"
    assert_rows(corr_df, columns, ("A", 3, 0.5), ("flat", 2, None), ("single", 1, None))


def test_price_extremes_use_earliest_timestamp_and_zero_is_not_negative(priced):
    log_df = priced(
        *[
            (time, price, 1, 1)
            for time, price in zip(
                times("2026-01-15 10:00", 6), (0, 30, -5, 30, -5, None)
            )
        ]
    )
    columns = "intervals mean_price share_negative min_price min_time_utc max_price max_time_utc"
    assert_rows(prices.price_summary(log_df), columns, (5, 10, 0.4, -5, T2, 30, T1))


def test_hourly_quartiles_group_both_occurrences_of_the_repeated_dst_hour(priced):
    log_df = priced(
        *[
            (time, price, 1, 1)
            for time, price in zip(times("2026-10-25 00:00", 4), (10, 30, 7, None))
        ]
    )
    profile_df = prices.hourly_price_profile(log_df)
    assert_rows(
        profile_df,
        "local_hour intervals q25 q50 q75",
        (2, 2, 15, 20, 25),
        (3, 1, 7, 7, 7),
    )


def test_share_above_day_ahead_excludes_equal_prices(priced):
    log_df = priced(
        (T0, 50, 50, None), (T1, 50, 80, 0), (T2, 50, None, 0), (T3, None, 1, 0)
    )
    assert_rows(
        prices.spread_profile(log_df),
        "intervals mean_spread_eur_mwh share_above_day_ahead",
        (2, -15, 0.5),
    )


def test_monthly_tau_uses_market_months_and_an_inclusive_symmetry_threshold(priced):
    log_df = priced((T0, 50, 0, None), (JANUARY, 50, 8, 108), (FEBRUARY, 50, 50, 50))
    assert_rows(
        prices.monthly_tau(log_df),
        "month intervals c_long c_short tau verdict",
        ("2026-01", 1, 42, 58, 0.42, "symmetric"),
        ("2026-02", 1, 0, 0, None, None),
    )


def test_price_ranges_use_at_most_three_series_and_fall_back_to_the_top_ranked_zone(
    given, market
):
    log_df = market(
        *[
            (IMBALANCE_PRICE, name, T0, value, RETRIEVED_AT, "B")
            for name, value in zip("abcd", (1, 2, 3, 99))
        ],
        (IMBALANCE_PRICE, "Long", T0, -7, RETRIEVED_AT, "C"),
        (IMBALANCE_PRICE, "Long", T0, 500, RETRIEVED_AT, "0 unlisted"),
        *[
            (DAY_AHEAD_PRICE, DAY_AHEAD_PRICE, T0, 40, RETRIEVED_AT, zone)
            for zone in "AC"
        ],
    )
    zones_df = given("bidding_zones", "zone list_rank", ("A", 1), ("C", 2), ("B", 2))
    ranges_df = prices.price_ranges(log_df)
    columns = "zone source_zone price_series imbalance_min imbalance_max day_ahead_max"
    expected = [
        ("A", "B", 3, 1, 3, None),
        ("B", "B", 3, 1, 3, None),
        ("C", "C", 1, -7, -7, 40),
    ]
    assert_rows(prices.imbalance_price_range(ranges_df, zones_df), columns, *expected)
    no_fallback_df = prices.imbalance_price_range(
        ranges_df, zones_df.filter("zone = 'A'")
    )
    assert_rows(no_fallback_df, columns, ("A", "A", 0, None, None, 40))


def test_report_coverage_spans_utc_dates_and_counts_market_days(report_rows):
    columns = "first_day last_day intervals days mean_spread_eur_mwh"
    assert_rows(
        reports.report_coverage(report_rows),
        columns,
        (date(2026, 1, 31), date(2026, 2, 1), 4, 2, 8),
    )


def test_monthly_costs_split_at_market_midnight(report_rows):
    assert_rows(
        reports.cost_by_month(report_rows),
        "baseline month baseline_k model_k",
        ("pers", "2026-01", 0.1, 0.1),
        ("pers", "2026-02", 0.08, 0.04),
        ("tso", "2026-01", 0.2, 0.1),
        ("tso", "2026-02", 0.4, 0.04),
    )


def test_worst_intervals_break_ties_by_time_and_sort_null_costs_last(report_rows):
    expected = [(1, JANUARY, 100), (2, FEBRUARY, 100), (3, FEBRUARY + 2 * HOUR, -60)]
    assert_rows(
        reports.worst_intervals(report_rows, 3),
        "cost_rank valid_time_utc cost_eur",
        *expected,
    )


def test_refetch_with_unchanged_value_is_not_a_restatement(market):
    fetches = [
        (T0, 10, 1),
        (T0, 8, 1),
        (T0, 14, 2),
        (T0, 12, 5),
        (T0, 12, 9),
        (T1, 3, 2),
        (T1, 3, 4),
        (T2, 1, 3),
    ]
    gas_rows = [
        (GENERATION, "Gas", time, mw, T0 + delay_hours * HOUR)
        for time, mw, delay_hours in fetches
    ]
    log_df = market(*gas_rows, (GENERATION, "Oil", T0, 1))
    assert_rows(
        revisions.restatement_audit(log_df),
        "variable intervals intervals_refetched intervals_restated restatements mean_abs_change max_delay_hours",
        ("Gas", 3, 2, 1, 2, 3, 5),
        ("Oil", 1, 0, 0, 0, None, None),
    )


def test_resolution_interpolates_the_median_step(market):
    timestamps = [
        T0 + quarter_hours * HOUR / 4 for quarter_hours in (0, 0, 1, 2, 6, 14)
    ]
    log_df = market(
        *[(GENERATION, "Gas", time, 1) for time in timestamps],
        (GENERATION, "Oil", T0, 1),
    )
    assert_rows(
        coverage.infer_resolution(log_df),
        "variable intervals median_step_seconds min_step_seconds max_step_seconds irregular_steps",
        ("Gas", 5, 2250, 900, 7200, 4),
        ("Oil", 1, None, None, None, 0),
    )


def test_delivery_calendar_fills_gaps_and_handles_dst(market):
    first = at("2026-03-28 12:00")
    last = at("2026-03-30 12:00")
    log_df = market(
        (FORECAST, WIND, first, 1),
        (GENERATION, WIND, first, 1),
        *[(FORECAST, WIND, last, 1)] * 2,
    )
    assert_rows(
        coverage.delivery_calendar(log_df),
        "start_utc day_hours deadline_utc datasets_landed needs_backfill",
        (at("2026-03-27 23:00"), 24, at("2026-03-27 17:00"), 2, False),
        (at("2026-03-28 23:00"), 23, at("2026-03-28 17:00"), 0, True),
        (at("2026-03-29 22:00"), 24, at("2026-03-29 16:00"), 1, True),
    )


def test_calendar_features_use_utc(spark):
    timestamps = [
        (at("2026-01-31 18:00"),),
        (at("2026-01-31 22:30"),),
        (at("2026-02-01 00:00"),),
        (None,),
    ]
    features_df = features.calendar_features(
        make_df(spark, "valid_time_utc timestamp_ntz", timestamps)
    )
    assert_rows(
        features_df,
        "hour_sin hour_cos month",
        (-1, 0, 1),
        (-0.382683432, 0.923879533, 1),
        (0, 1, 2),
        (None,) * 3,
    )


def test_mart_summary_skips_nulls(spark):
    schema = "actual_mw double, wind_speed_100m_v double, wind_speed_100m_model_sd double, ws_site_sd double"
    mart_df = make_series_df(
        spark,
        schema,
        [(T1, 0, 5, 0, None), (T0, None, 0, 3, None), (T3, None, None, None, None)],
    )
    assert_rows(
        mart.mart_summary(mart_df).drop("zone", "technology"),
        "",
        (3, T0, T3, 1, 2, 1.5, None),
    )


def test_ingest_summary_counts_ingested_rows_per_request(spark):
    """The response bodies are synthetic."""
    in_range = "2026-01-15 23:00:00+01:00"
    out_of_range = "2026-01-16 00:00:00+01:00"
    responses = [
        make_market_response(
            1,
            "time,Solar,Wind",
            f"{in_range},1,2",
            f"{out_of_range},3,4",
            days=("2026-01-14", "2026-01-15"),
        ),
        make_market_response(2, "time,Solar,Wind", f"{in_range},,5"),
        make_market_response(
            3, "time,Solar", f"{in_range},1", zone="B", error_text="timed out"
        ),
    ]
    assert_rows(
        market_payloads.ingest_summary(table(spark, "market_responses", responses)),
        "zone failed published days_requested days_written row_count intervals variables",
        ("A", False, True, 2, 1, 1, 1, "Wind"),
        ("B", True, False, 1, 0, 0, 0, ""),
    )


def test_weather_run_issued_exactly_at_the_deadline_is_kept(spark):
    hourly = {
        "time": ["2026-01-15T16:00", "2026-01-15T17:00", "2026-01-15T18:00"],
        "wind_speed_100m_previous_day1": [None, 1, 1],
        "wind_speed_100m_previous_day2": [2, 2, 2],
    }
    parsed_df = weather_payloads.parse_weather_responses(
        table(spark, "weather_responses", [make_weather_response(1, hourly)] * 2)
    )
    with_sites_df = weather_payloads.attach_sites(
        parsed_df, table(spark, "weather_sites", [make_site_row("north", 0)])
    )
    assert_rows(
        weather_payloads.lead_summary(weather_payloads.candidate_runs(with_sites_df)),
        "horizon rows_kept rows_too_late lead1_rows lead2_rows min_headroom_hours",
        ("day_ahead", 3, 1, 1, 2, 0),
        ("intraday", 3, 0, 2, 1, 23),
    )
