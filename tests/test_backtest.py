"""Backtest tests: out-of-sample forecast skill and no look-ahead leakage."""

from dataclasses import replace

import pandas as pd
import pytest
from pyspark.sql.functions import col, count, lit, when

from gridtally import Learner
from gridtally.errors import InvalidInputError
from gridtally.jobs.marts import MartInputs, publish_candidate
from gridtally.jobs.outputs import OutputStore
from gridtally.names import PRICES
from gridtally.operators import experiments
from gridtally.operators.backtest import (
    backtest_summary,
    backtest_sweep,
    walk_forward_predict,
)
from gridtally.operators.features import feature_matrix
from gridtally.operators.fitting import TrainingConfig, fit_and_predict
from gridtally.operators.revisions import first_published
from gridtally.sources.scratch import materialize
from tests.support import HOUR, at, collect_sorted, write_tables
from tests.wind_farm import SETTINGS, SINGLE, combine_farms, make_wind_farm

DAY_AHEAD_SETTINGS = replace(SETTINGS, horizon="day_ahead")


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    farms = combine_farms(make_wind_farm("dual"), make_wind_farm("single", SINGLE))
    return MartInputs.read(
        spark, write_tables(tmp_path_factory.mktemp("farms"), **farms)
    )


@pytest.fixture(scope="module")
def mart(inputs):
    return materialize(inputs.mart(SETTINGS), "mart")


@pytest.fixture(scope="module")
def evening_mart(inputs):
    return materialize(inputs.mart(DAY_AHEAD_SETTINGS), "mart")


@pytest.fixture(scope="module")
def backtest(mart):
    return walk_forward_predict(feature_matrix(mart, SETTINGS), SETTINGS)


@pytest.fixture(scope="module")
def predicted(backtest):
    return to_sorted_pandas(backtest.predictions)


def to_sorted_pandas(predictions) -> pd.DataFrame:
    return (
        predictions.toArrow()
        .to_pandas()
        .sort_values(["zone", "valid_time_utc"], ignore_index=True)
    )


def predict(mart, settings=SETTINGS) -> pd.DataFrame:
    return to_sorted_pandas(
        walk_forward_predict(feature_matrix(mart, settings), settings).predictions
    )


def perturb_columns_after(mart, columns, cutoff):
    is_after_cutoff = col("valid_time_utc") > lit(cutoff.isoformat()).cast(
        "timestamp_ntz"
    )
    return mart.withColumns(
        {
            name: when(is_after_cutoff, 3 * col(name) + 7).otherwise(col(name))
            for name in columns
        }
    )


def error(pdf: pd.DataFrame, schedule_col: str) -> float:
    return (pdf.actual_mw - pdf[schedule_col]).abs().mean()


def test_model_outperforms_tso_forecast_out_of_sample(predicted):
    assert predicted.predicted_mw.corr(predicted.actual_mw) > 0.95
    assert (
        0 < error(predicted, "predicted_mw") < 0.6 * error(predicted, "tso_forecast_mw")
    )


def test_quantile_is_set_only_under_dual_pricing(predicted):
    taus = predicted.groupby("zone").tau
    assert taus.mean()["dual"] == pytest.approx(0.4) and taus.count()["single"] == 0


def test_summary_matches_audit_and_predictions(backtest, predicted):
    assert backtest.audit.where("max_train_valid_time_utc > cutoff_utc").isEmpty()
    summary = (
        backtest_summary(backtest.audit, backtest.predictions)
        .where("zone = 'dual'")
        .first()
    )
    dual_pdf = predicted[predicted.zone == "dual"]
    assert (summary.days_predicted, summary.days_abstained, summary.refits) == (
        17,
        14,
        3,
    )
    assert (summary.intervals_scored, summary.mae_candidate_mw) == (
        len(dual_pdf),
        pytest.approx(error(dual_pdf, "predicted_mw")),
    )


def test_zone_predictions_are_independent_of_other_zones_and_row_order(mart, predicted):
    standalone_pdf = predict(mart.where("zone = 'dual'").repartition(5))
    assert (
        standalone_pdf.predicted_mw.tolist()
        == predicted[predicted.zone == "dual"].predicted_mw.tolist()
    )


def test_actuals_affect_predictions_only_after_two_hour_lag(mart, predicted):
    cutoff = at("2026-03-29 10:00")
    is_unchanged = (
        predict(perturb_columns_after(mart, ["actual_mw"], cutoff)).predicted_mw
        == predicted.predicted_mw
    )
    assert predicted.valid_time_utc[~is_unchanged].min() == cutoff + 3 * HOUR


def test_prices_after_fit_cutoff_do_not_leak_into_predictions(
    mart, backtest, predicted
):
    first_fit_date, cutoff = collect_sorted(
        backtest.audit.where("refit"), "fit_date", "cutoff_utc"
    )[0]
    is_unchanged = (
        predict(perturb_columns_after(mart, PRICES[1:], cutoff)).predicted_mw
        == predicted.predicted_mw
    )
    assert is_unchanged.tolist() == (predicted.fit_date == first_fit_date).tolist()


def test_day_ahead_predictions_ignore_post_cutoff_data_and_later_days(evening_mart):
    result = walk_forward_predict(
        feature_matrix(evening_mart, DAY_AHEAD_SETTINGS), DAY_AHEAD_SETTINGS
    )
    first_fit_date, cutoff = collect_sorted(
        result.audit.where("refit"), "fit_date", "cutoff_utc"
    )[0]
    before = to_sorted_pandas(result.predictions)
    end_of_day = before[before.delivery_date == first_fit_date].valid_time_utc.max()
    perturbed_mart = perturb_columns_after(
        evening_mart, ["actual_mw", *PRICES[1:]], cutoff
    )
    after = predict(
        perturb_columns_after(
            perturbed_mart, ["wind_speed_100m_v", "tso_forecast_mw"], end_of_day
        ),
        DAY_AHEAD_SETTINGS,
    )
    assert cutoff.hour == 16
    assert (after.predicted_mw == before.predicted_mw).tolist() == (
        before.delivery_date == first_fit_date
    ).tolist()


@pytest.mark.parametrize(
    "settings",
    [
        DAY_AHEAD_SETTINGS,
        replace(DAY_AHEAD_SETTINGS, refit_days=99, train_window_days=None),
    ],
)
def test_model_without_tso_features_is_independent_of_tso_forecast(
    evening_mart, settings
):
    def compute_maes(mart):
        comparison_df = experiments.tso_feature_comparison(
            feature_matrix(mart.where("zone = 'dual'"), settings), settings
        )
        return dict(
            collect_sorted(comparison_df, "uses_tso_forecast", "mae_candidate_mw")
        )

    before = compute_maes(evening_mart)
    after = compute_maes(
        perturb_columns_after(evening_mart, ["tso_forecast_mw"], at("2026-03-15"))
    )
    assert after[False] == pytest.approx(before[False]) and after[
        True
    ] != pytest.approx(before[True])


def test_sweep_variant_matches_standalone_backtest(mart, predicted):
    variants = {
        "plain": SETTINGS,
        "twin": SETTINGS,
        "other": replace(SETTINGS, cost_weighted=False, refit_days=5),
    }
    sweep_pdf = to_sorted_pandas(
        backtest_sweep(feature_matrix(mart, SETTINGS), variants).predictions
    )
    by_variant = sweep_pdf.groupby("variant").predicted_mw.agg(list)
    assert (
        by_variant["plain"]
        == by_variant["twin"]
        == predicted.predicted_mw.tolist()
        != by_variant["other"]
    )


def test_windows_with_identical_training_rows_have_equal_scores(mart):
    sweep = experiments.training_window_sweep(
        feature_matrix(mart, SETTINGS), SETTINGS, [12, 90, None]
    )
    rows = {row.train_window: row for row in sweep.where("zone = 'dual'").collect()}
    assert (
        rows["90"].mae_ratio
        == pytest.approx(rows["expanding"].mae_ratio)
        != rows["12"].mae_ratio
    )
    assert len({row.intervals for row in rows.values()}) == 1


def test_objectives_differ_only_under_dual_pricing(mart):
    sweep = experiments.objective_sweep(feature_matrix(mart, SETTINGS), SETTINGS)
    costs = {
        tuple(key): value
        for *key, value in collect_sorted(
            sweep, "zone", "objective", "cost_weighted", "candidate_cost_eur"
        )
    }
    for weighted in (True, False):
        assert costs["single", "euros", weighted] == pytest.approx(
            costs["single", "mw", weighted]
        )
        assert costs["dual", "euros", weighted] != pytest.approx(
            costs["dual", "mw", weighted]
        )


def test_vintages_differ_only_where_values_were_restated(inputs, backtest):
    actuals_df = inputs.market.where("zone = 'dual' AND dataset = 'actual_generation'")
    preliminary_df = actuals_df.withColumns(
        {"value": col("value") * 0.8, "retrieved_at_utc": col("valid_time_utc")}
    )
    first_vintage_mart = replace(
        inputs, market=first_published(inputs.market.union(preliminary_df))
    ).mart(SETTINGS)
    first_vintage_backtest = walk_forward_predict(
        feature_matrix(first_vintage_mart, SETTINGS), SETTINGS
    )
    rows = {
        (row.zone, row.vintage): row
        for row in experiments.restatement_comparison(
            first_vintage_backtest, backtest
        ).collect()
    }
    assert rows["single", "first"][3:] == rows["single", "current"][3:]
    assert rows["single", "first"].intervals_restated == 0
    assert rows["dual", "first"].intervals_restated == rows["dual", "first"].intervals
    assert (
        rows["dual", "first"].mae_candidate_mw
        > 2 * rows["dual", "current"].mae_candidate_mw
    )


def test_large_fit_learns_quantile_under_heteroscedastic_noise(spark):
    """A shifted mean could match the quantile overall, but only pinball loss matches it at both noise levels."""
    series_df = spark.range(320_000).selectExpr(
        "'A' AS zone",
        "'Solar' AS technology",
        "TIMESTAMP_NTZ '2020-01-01 00:00:00' + make_dt_interval(0, 0, int(id)) AS valid_time_utc",
        "date(valid_time_utc) AS delivery_date",
        "true AS complete",
        "array(float(rand(1)), float(id % 2)) AS inputs",
        "500 * inputs[0] + randn(2) * IF(id % 2 = 1, 80, 15) AS actual_mw",
        "double(id % 2) AS tso_forecast_mw",
        *[f"double(NULL) AS {price}" for price in PRICES],
    )
    features_df = materialize(series_df, "long-series")
    prediction_days_df = (
        features_df.where("delivery_date > DATE '2020-07-28'")
        .select("zone", "technology", "delivery_date")
        .distinct()
    )
    prediction_days_df = prediction_days_df.selectExpr(
        "*",
        "DATE '2020-07-29' AS fit_date",
        "TIMESTAMP_NTZ '2019-12-31 00:00:00' AS train_after_utc",
        "TIMESTAMP_NTZ '2020-07-28 00:00:00' AS fit_cutoff_utc",
        "0.15D AS tau",
        "0 AS recipe",
        "'only' AS variant",
    )
    fitted_df = fit_and_predict(
        features_df,
        prediction_days_df,
        [TrainingConfig((0, 1), False, Learner(trees=60, rate=0.2))],
    )
    predicted = to_sorted_pandas(fitted_df.where("model IS NULL"))
    coverage = (
        (predicted.actual_mw < predicted.predicted_mw)
        .groupby(predicted.tso_forecast_mw)
        .mean()
    )
    assert coverage.tolist() == pytest.approx([0.15, 0.15], abs=0.025)


def test_insufficient_history_yields_nulls_and_empty_mart_raises(spark, mart):
    long_history_settings = replace(
        SETTINGS, min_train_days=10_000, train_window_days=None
    )
    candidate = publish_candidate(mart, OutputStore(spark), long_history_settings)
    assert tuple(candidate.agg(count("*"), count("candidate_mw")).first()) == (
        mart.count(),
        0,
    )
    with pytest.raises(InvalidInputError, match="empty"):
        publish_candidate(mart.where("zone = 'nowhere'"), OutputStore(spark), SETTINGS)
