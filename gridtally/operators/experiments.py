"""Experiments that compare training configurations, always on the intervals predicted by every variant."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, split, struct, try_divide

from gridtally.functions.columns import (
    all_not_null,
    mean_absolute_error,
    alias_columns,
    unpivot_cases,
    fraction_where,
)
from gridtally.functions.pricing import settle
from gridtally.names import DAY, INTERVAL, PRICES, SERIES
from gridtally.operators.backtest import BacktestResult, backtest_sweep
from gridtally.operators.intervals import with_interval_hours
from gridtally.settings import DEFAULT_SETTINGS, Objective, Settings

TRAINING_WINDOWS = (60, 90, 180, 270, None)


def _predictions_with_actuals(backtest: BacktestResult) -> DataFrame:
    return backtest.predictions.filter(col("actual_mw").isNotNull())


def _aggregate_by_variant(
    df: DataFrame, extra_metrics: Mapping[str, Column]
) -> DataFrame:
    return df.groupBy(*SERIES, "variant").agg(
        count("*").alias("intervals"),
        mean_absolute_error("tso_forecast_mw").alias("mae_tso_mw"),
        mean_absolute_error("predicted_mw").alias("mae_candidate_mw"),
        *alias_columns(extra_metrics),
    )


def training_window_sweep(
    features: DataFrame,
    settings: Settings,
    windows: Sequence[int | None] = TRAINING_WINDOWS,
) -> DataFrame:
    """Compare training window lengths in days, where None uses all history. Each must cover the minimum history."""
    variants = {
        str(days or "expanding"): replace(settings, train_window_days=days)
        for days in windows
    }
    sweep = backtest_sweep(features, variants)
    predictions = _predictions_with_actuals(sweep).withColumn(
        "variants", count("*").over(Window.partitionBy(*INTERVAL))
    )
    errors = _aggregate_by_variant(
        predictions.filter(col("variants") == len(variants)), {}
    )
    refits = sweep.audit.groupBy(*SERIES, "variant").agg(
        count_if("refit").alias("refits")
    )
    return errors.join(refits, [*SERIES, "variant"]).select(
        *SERIES,
        col("variant").alias("train_window"),
        "refits",
        "intervals",
        "mae_tso_mw",
        "mae_candidate_mw",
        try_divide("mae_candidate_mw", "mae_tso_mw").alias("mae_ratio"),
    )


def objective_sweep(
    features: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare both objectives, with and without cost weights, by accuracy and by settlement cost."""
    variants = {
        f"{objective} {weighted}": replace(
            settings, objective=objective, cost_weighted=weighted
        )
        for objective in Objective
        for weighted in (False, True)
    }
    sweep = backtest_sweep(features, variants)
    interval_hours = with_interval_hours(sweep.intervals.select(*INTERVAL, DAY)).drop(
        DAY
    )
    priced_df = (
        _predictions_with_actuals(sweep)
        .filter(all_not_null(PRICES))
        .join(interval_hours, list(INTERVAL))
    )
    cost_metrics = {
        "tso_cost_eur": F.sum(settle(col("tso_forecast_mw")).cost_eur),
        "candidate_cost_eur": F.sum(settle(col("predicted_mw")).cost_eur),
    }
    variant_parts = split("variant", " ")
    return _aggregate_by_variant(priced_df, cost_metrics).select(
        *SERIES,
        variant_parts[0].alias("objective"),
        variant_parts[1].cast("boolean").alias("cost_weighted"),
        "intervals",
        "mae_tso_mw",
        "tso_cost_eur",
        "mae_candidate_mw",
        "candidate_cost_eur",
        (col("tso_cost_eur") - col("candidate_cost_eur")).alias("saved_eur"),
    )


def tso_feature_comparison(features: DataFrame, settings: Settings) -> DataFrame:
    """Compare models trained with and without the published TSO forecast as a feature.

    Both train on the same rows. Use day-ahead settings, because the intraday outturn features
    also leak the published forecast into the model.
    """
    variants = {
        str(enabled): replace(settings, use_tso_forecast=enabled)
        for enabled in (True, False)
    }
    actual = col("actual_mw")
    bias_metrics = {
        "bias_tso_mw": avg(actual - col("tso_forecast_mw")),
        "bias_candidate_mw": avg(actual - col("predicted_mw")),
        "share_long": fraction_where(actual > col("predicted_mw")),
    }
    return _aggregate_by_variant(
        _predictions_with_actuals(backtest_sweep(features, variants)), bias_metrics
    ).select(
        *SERIES,
        col("variant").cast("boolean").alias("uses_tso_forecast"),
        "intervals",
        "mae_tso_mw",
        "bias_tso_mw",
        "mae_candidate_mw",
        "bias_candidate_mw",
        "share_long",
    )


def weather_lead_comparison(
    latest: BacktestResult, two_days_old: BacktestResult
) -> DataFrame:
    """Measure the accuracy lost by using two-day-old weather runs instead of the latest available at the deadline."""
    stale_df = _predictions_with_actuals(two_days_old).select(
        *INTERVAL, col("predicted_mw").alias("stale_mw")
    )
    latest_mae = mean_absolute_error("predicted_mw")
    stale_mae = mean_absolute_error("stale_mw")
    return (
        _predictions_with_actuals(latest)
        .join(stale_df, list(INTERVAL))
        .groupBy(*SERIES)
        .agg(
            count("*").alias("intervals"),
            mean_absolute_error("tso_forecast_mw").alias("mae_tso_mw"),
            latest_mae.alias("mae_freshest_mw"),
            stale_mae.alias("mae_lead2_mw"),
            try_divide(100 * (stale_mae - latest_mae), latest_mae).alias("penalty_pct"),
        )
    )


def restatement_comparison(first: BacktestResult, current: BacktestResult) -> DataFrame:
    """Measure look-ahead bias by comparing a model trained on first-published values with one trained on restated ones.

    Both are evaluated against the current values, on the rows that have an actual and a prediction from both.
    """
    first_df = first.predictions.select(
        *INTERVAL, struct("actual_mw", "predicted_mw").alias("then")
    )
    interval_hours = with_interval_hours(current.intervals.select(*INTERVAL, DAY)).drop(
        DAY
    )
    joined_df = (
        _predictions_with_actuals(current)
        .join(first_df, list(INTERVAL))
        .join(interval_hours, list(INTERVAL))
    )
    tso_cost = F.sum(settle(col("tso_forecast_mw")).cost_eur)

    def build_metrics(prediction_col: str) -> dict[str, Column]:
        cost = F.sum(settle(col(prediction_col)).cost_eur)
        return {
            "intervals": count("*"),
            "intervals_restated": count_if(col("then.actual_mw") != col("actual_mw")),
            "mae_tso_mw": mean_absolute_error("tso_forecast_mw"),
            "tso_cost_eur": tso_cost,
            "mae_candidate_mw": mean_absolute_error(prediction_col),
            "candidate_cost_eur": cost,
            "saved_eur": tso_cost - cost,
        }

    metrics_by_vintage = {
        "first": build_metrics("then.predicted_mw"),
        "current": build_metrics("predicted_mw"),
    }
    return joined_df.groupBy(*SERIES).agg(unpivot_cases("vintage", metrics_by_vintage))
