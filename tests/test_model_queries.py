"""Tests for the prediction coverage and accuracy of model-fitting queries with default settings."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from gridtally.jobs.ingest import ingest_all
from gridtally.jobs.marts import MartInputs
from gridtally.names import INTERVAL, SERIES, SERIES_DAY
from gridtally.plans import (
    backtests,
    backtests_sql,
    checks_sql,
    marts_sql,
    revisions_sql,
)
from gridtally.plans.common_sql import day_ahead_deadline_sql
from tests.support import HOUR, run_sql


@pytest.fixture(scope="module")
def audit(sample_dir):
    return run_sql(backtests_sql.WALK_FORWARD_AUDIT, sample_dir).to_pandas()


@pytest.fixture(scope="module")
def due(sample_dir, audit):
    """Return the rows that should get a prediction: complete intervals on eligible days."""
    features_pdf = (
        run_sql(marts_sql.FEATURE_MATRIX, sample_dir)
        .to_pandas()
        .merge(audit, on=list(SERIES_DAY))
    )
    return features_pdf[features_pdf.complete & features_pdf.eligible]


@pytest.fixture
def run(spark, sample_dir):
    return lambda query: query(spark, sample_dir).toArrow().to_pandas()


def keys(pdf, *extra_columns):
    return sorted(pdf[[*INTERVAL, *extra_columns]].itertuples(index=False))


def assert_beats_tso_forecast(pdf, prediction_col):
    scored_pdf = pdf.dropna(subset=[prediction_col, "actual_mw"])
    model_error = scored_pdf.actual_mw - scored_pdf[prediction_col]
    tso_error = scored_pdf.actual_mw - scored_pdf.tso_forecast_mw
    assert scored_pdf[prediction_col].corr(scored_pdf.actual_mw) > 0.8
    assert (
        model_error.abs().mean() < tso_error.abs().mean()
        and (model_error**2).mean() < (tso_error**2).mean()
    )


def compute_error_ratio(pdf, mae_col="mae_candidate_mw"):
    return (pdf[mae_col] * pdf.intervals).sum() / (pdf.mae_tso_mw * pdf.intervals).sum()


def test_candidate_forecast(run, sample_dir, due):
    result_pdf = run(backtests.candidate_forecast)
    assert keys(result_pdf) == keys(
        run_sql(marts_sql.FORECAST_ERROR_MART, sample_dir).to_pandas()
    )
    assert keys(result_pdf[np.isfinite(result_pdf.candidate_mw)]) == keys(due)
    assert_beats_tso_forecast(result_pdf, "candidate_mw")


def test_daily_schedule_continues_walk_forward_over_newly_ingested_days(
    spark, data_root, tmp_path
):
    data_dir = f"{data_root}/sf0.01"
    ingest_all(spark, data_dir, f"{tmp_path}/lake")
    combined_inputs = MartInputs.with_archive(
        spark, f"{tmp_path}/lake", data_dir, data_dir
    )
    for name, df in zip(
        ("market_log", "weather_log", "weather_sites"), vars(combined_inputs).values()
    ):
        pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
    audit_before, audit_after = (
        run_sql(backtests_sql.WALK_FORWARD_AUDIT, str(path)).to_pandas()
        for path in (data_dir, tmp_path)
    )
    last_day, last_fit = (
        dict(pdf.groupby(list(SERIES)).delivery_date.max())
        for pdf in (audit_before, audit_before[audit_before.refit])
    )
    new_days = []
    for zone, technology, day, eligible in sorted(
        audit_after[[*SERIES_DAY, "eligible"]].itertuples(index=False)
    ):
        if day > last_day.get(series := (zone, technology), day.min):
            if eligible and (day - last_fit.get(series, day.min)).days >= 30:
                last_fit[series] = day
            new_days.append((*series, day, last_fit[series] if eligible else None))
    features_pdf = run_sql(marts_sql.FEATURE_MATRIX, str(tmp_path)).to_pandas()
    expected_pdf = features_pdf.merge(
        pd.DataFrame(new_days, columns=[*SERIES_DAY, "fit_date"])
    )

    result_pdf = backtests.daily_schedule(spark, data_dir).toArrow().to_pandas()
    predicted_pdf = result_pdf[np.isfinite(result_pdf.candidate_mw)]
    eligible_pdf = expected_pdf[expected_pdf.complete & expected_pdf.fit_date.notna()]
    assert (
        keys(result_pdf) == keys(expected_pdf)
        and len(predicted_pdf) == result_pdf.fit_date.count() > 0
    )
    assert keys(predicted_pdf, "fit_date") == keys(eligible_pdf, "fit_date")
    assert_beats_tso_forecast(result_pdf, "candidate_mw")


def test_day_ahead_candidate(run, sample_dir):
    eligible_sql = f"""
    WITH matrix AS MATERIALIZED (
        SELECT *, {day_ahead_deadline_sql("delivery_date")} - INTERVAL 1 HOUR AS cutoff
        FROM ({marts_sql.FEATURE_MATRIX_DAY_AHEAD}) WHERE complete
    )
    SELECT * FROM matrix m WHERE 90 <= (
        SELECT count(DISTINCT delivery_date) FROM matrix h
        WHERE h.zone = m.zone AND h.technology = m.technology AND h.actual_mw IS NOT NULL
            AND h.valid_time_utc > m.cutoff - INTERVAL 90 DAY AND h.valid_time_utc <= m.cutoff
    )
    """
    result_pdf = run(backtests.candidate_forecast_day_ahead)
    assert keys(result_pdf.dropna(subset="candidate_mw")) == keys(
        run_sql(eligible_sql, sample_dir).to_pandas()
    )
    assert result_pdf.fit_date.isna().equals(result_pdf.candidate_mw.isna())
    assert_beats_tso_forecast(result_pdf, "candidate_mw")


def test_mean_model(run, due):
    result_pdf = run(backtests.backtest_mean_model)
    assert keys(result_pdf, "fit_date") == keys(due, "fit_date")
    assert_beats_tso_forecast(result_pdf, "predicted_mw")


def test_quantile_model(run, due):
    result_pdf = run(backtests.backtest_quantile_model)

    def compute_pinball_loss(forecast):
        residual = result_pdf.actual_mw - forecast
        return np.maximum(
            result_pdf.tau * residual, (result_pdf.tau - 1) * residual
        ).mean()

    assert keys(result_pdf, "fit_date") == keys(due.dropna(subset="tau"), "fit_date")
    assert compute_pinball_loss(result_pdf.predicted_mw) < compute_pinball_loss(
        result_pdf.tso_forecast_mw
    )


def test_quantile_model_is_calibrated_over_at_least_1000_intervals(spark, data_root):
    scored_pdf = (
        backtests.backtest_quantile_model(spark, f"{data_root}/sf0.01")
        .dropna()
        .toArrow()
        .to_pandas()
    )
    assert len(scored_pdf) >= 1000
    assert (scored_pdf.actual_mw < scored_pdf.predicted_mw).mean() == pytest.approx(
        scored_pdf.tau.mean(), abs=0.15
    )


def test_backtest_summary(run, audit):
    summary_pdf = run(backtests.backtest_summary).set_index(list(SERIES)).sort_index()
    expected_counts = audit.groupby(list(SERIES))[["predicted", "refit"]].sum()
    assert (
        summary_pdf[["days_predicted", "refits"]].to_numpy().tolist()
        == expected_counts.to_numpy().tolist()
    )
    assert (summary_pdf.mae_improvement_pct > 0).equals(
        summary_pdf.intervals_scored > 0
    )


@pytest.mark.parametrize(
    ("query", "choice", "count"),
    [
        (backtests.training_window_sweep, ["train_window"], 5),
        (backtests.objective_sweep, ["objective", "cost_weighted"], 4),
        (backtests.tso_feature_comparison, ["uses_tso_forecast"], 2),
        (backtests.restatement_backtest, ["vintage"], 2),
    ],
)
def test_sweep_variants_have_equal_interval_counts_and_beat_tso_forecast(
    run, query, choice, count
):
    variant_pdfs = [pdf for _, pdf in run(query).groupby(choice)]
    assert [pdf.intervals.sum() for pdf in variant_pdfs] == [
        variant_pdfs[0].intervals.sum()
    ] * count
    assert all(0 < compute_error_ratio(pdf) < 1 for pdf in variant_pdfs)


def test_scoreboard_and_decomposition_costs_match_published_predictions(
    run, sample_dir
):
    intervals_pdf = run_sql(revisions_sql.MARKET_INTERVALS, sample_dir).to_pandas()
    lagged_pdf = intervals_pdf[[*INTERVAL, "actual_mw"]].assign(
        valid_time_utc=intervals_pdf.valid_time_utc + 2 * HOUR
    )
    intervals_pdf = intervals_pdf.merge(
        lagged_pdf, "left", INTERVAL, suffixes=("", "_earlier")
    )
    intervals_pdf = intervals_pdf.merge(
        run(backtests.candidate_forecast)[[*INTERVAL, "candidate_mw"]]
    ).sort_values("valid_time_utc")
    intervals_pdf["mwh"] = (
        intervals_pdf.actual_mw - intervals_pdf.candidate_mw
    ) * intervals_pdf.interval_hours

    common_pdf = intervals_pdf.dropna()
    cost = common_pdf.mwh * (
        common_pdf.price_day_ahead
        - common_pdf.price_long.where(common_pdf.mwh >= 0, common_pdf.price_short)
    )
    scoreboard_pdf = (
        run(backtests.model_scoreboard)
        .groupby("schedule")[["intervals", "cost_eur"]]
        .sum()
    )
    assert scoreboard_pdf.loc["candidate"].tolist() == pytest.approx(
        [len(common_pdf), cost.sum()]
    )

    reported_pdf = (
        intervals_pdf.dropna(subset=["mwh", "price_day_ahead"])
        .groupby(list(SERIES))
        .tail(-2)
    )
    decomposition_pdf = run(backtests.model_cost_decomposition).query(
        "schedule == 'candidate'"
    )
    cost = reported_pdf.mwh * (reported_pdf.price_day_ahead - reported_pdf.price_long)
    assert (
        decomposition_pdf.bias_term_eur + decomposition_pdf.covariance_term_eur
    ).sum() == pytest.approx(cost.sum())


def test_weather_lead_comparison(run):
    result_pdf = run(backtests.weather_lead_comparison)
    assert (
        0 < compute_error_ratio(result_pdf, "mae_freshest_mw") < 1
        and 0 < compute_error_ratio(result_pdf, "mae_lead2_mw") < 1
    )
    assert (result_pdf.penalty_pct != 0).all()


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_build_mart_status_matches_check_results(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    check_results = run_sql(checks_sql.CHECK_SUITE, data_dir).to_pylist()
    passed_by_check = {
        (row["zone"], row["technology"], row["check_name"]): row["passed"]
        for row in check_results
    }
    for row in backtests.build_mart(spark, data_dir).collect():
        leakage_passed, comparable_passed, well_posed_passed = (
            passed_by_check.get((row.zone, row.technology, name))
            for name in ("leakage", "comparable", "well_posed")
        )
        if leakage_passed is None:
            assert row.status == "missing_input"
        elif not (leakage_passed and comparable_passed):
            assert row.status == "mart_blocked"
        else:
            assert row.status == ("settled" if well_posed_passed else "cost_blocked")


def test_selective_refresh_leaves_unselected_series_unchanged(spark, odd_dir):
    totals_sql = f"SELECT zone, technology, count(*), sum(actual_mw) FROM ({marts_sql.FORECAST_ERROR_MART}) GROUP BY ALL"
    initial_totals = {
        row[:2]: row[2:]
        for row in run_sql(totals_sql, odd_dir)
        .to_pandas()
        .fillna(0)
        .itertuples(index=False)
    }
    rows = backtests.refresh_chosen_series(spark, odd_dir).collect()
    assert {row.chosen for row in rows} == {True, False}
    for row in rows:
        if row.status == "sites_blocked":
            assert row.chosen and row[4:] == (0, 0, 0, 0, 0)
        elif not row.chosen:
            assert (row.intervals, row.actual_sum_mw) == pytest.approx(
                initial_totals.get(row[:2], (0, 0))
            )
